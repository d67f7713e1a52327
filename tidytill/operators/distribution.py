"""Histograms and kernel density estimates for monetary amounts.

Bin edges are exact fractions and amounts are binned as integer cents, so an amount on an edge
always falls in the upper bin. Throughout this module, ``weight`` names a column of row counts for
pre-aggregated input.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.functions.literals import constant
from tidytill.functions.money import CENTS_PER_UNIT, to_cents
from tidytill.functions.numbers import floor_divide

_NICE_STEPS = (1, 2, 5)

# The Gaussian kernel underflows to 0 beyond this many bandwidths, so truncating it is lossless.
_KERNEL_CUTOFF = 39
_DENSITY_EPSILON = 1e-100


@dataclass(frozen=True)
class Extent:
    """The count, exact minimum and maximum, and sample standard deviation of an amount column."""

    count: int
    low: Fraction
    high: Fraction
    deviation: float | None

    @classmethod
    def of(cls, df: DataFrame, amount_col: str, weight: str | None = None) -> "Extent":
        cents = to_cents(amount_col)
        row_weight = _rows(weight)
        weighted = cents.cast("decimal(38)") * row_weight
        n, total, sum_squares, low, high = (
            df.dropna(subset=amount_col)
            .agg(
                F.sum(row_weight),
                F.sum(weighted),
                F.sum(weighted * cents),
                F.min(cents),
                F.max(cents),
            )
            .first()
        )
        low, high = (Fraction(bound or 0, CENTS_PER_UNIT) for bound in (low, high))
        if (n or 0) < 2:
            return cls(n or 0, low, high, None)
        variance = Fraction(n * int(sum_squares) - int(total) ** 2, n * (n - 1))
        return cls(n, low, high, math.sqrt(variance) / CENTS_PER_UNIT)


@dataclass(frozen=True)
class Bins:
    """``count`` adjacent left-closed bins. The last bin also includes its upper edge."""

    start: Fraction
    width: Fraction
    count: int

    @classmethod
    def equal_width(cls, extent: Extent, num_bins: int) -> "Bins":
        """Split the extent into ``num_bins`` bins, padding a zero-width extent by 0.5 per side."""
        margin = Fraction(1, 2) if extent.low == extent.high else 0
        low = extent.low - margin
        high = extent.high + margin
        return cls(low, (high - low) / num_bins, num_bins if extent.count else 0)

    @classmethod
    def round_width(cls, extent: Extent, target_bins: int) -> "Bins":
        """Build about ``target_bins`` bins on multiples of 1, 2 or 5 times a power of ten."""
        min_width = (extent.high - extent.low) / target_bins or Fraction(1)
        powers = (
            Fraction(10) ** exp for exp in count(math.floor(math.log10(min_width)) - 1)
        )
        widths = (step * power for power in powers for step in _NICE_STEPS)
        width = next(width for width in widths if width >= min_width)
        first = extent.low // width
        last = extent.high // width
        return cls(first * width, width, last - first + 1 if extent.count else 0)

    @property
    def edges(self) -> list[float]:
        return [float(self.start + i * self.width) for i in range(self.count + 1)]

    def index(self, amount_col: str) -> Column:
        """Return the zero-based bin index of an amount within the extent."""
        start = self.start * CENTS_PER_UNIT
        width = self.width * CENTS_PER_UNIT
        scale = math.lcm(start.denominator, width.denominator)
        index = floor_divide(
            to_cents(amount_col) * scale - int(start * scale), int(width * scale)
        )
        return F.when(index == self.count, self.count - 1).otherwise(index).cast("int")


def histogram(
    df: DataFrame, amount_col: str, bins: Bins, weight: str | None = None
) -> DataFrame:
    """Return ``bin``, ``bin_low``, ``bin_high`` and ``count`` per bin, including empty bins."""
    binned_df = df.dropna(subset=amount_col).select(
        bins.index(amount_col), _rows(weight)
    )
    edges = constant(bins.edges, "array<double>")
    return _sum_per_bin(binned_df, bins.count, "bin", "count").select(
        "bin",
        edges[F.col("bin")].alias("bin_low"),
        edges[F.col("bin") + 1].alias("bin_high"),
        "count",
    )


def kernel_density(
    df: DataFrame,
    amount_col: str,
    extent: Extent,
    num_points: int,
    weight: str | None = None,
) -> DataFrame:
    """Evaluate a Gaussian kernel density estimate on an evenly spaced grid over the extent.

    Returns ``point``, ``x`` and ``density``, with no rows for fewer than two distinct amounts.
    The bandwidth follows Scott's rule. Rows are pre-aggregated by amount, and each distinct
    amount contributes only to the grid points within the kernel cutoff.
    """
    if extent.low == extent.high:
        return df.sparkSession.range(0).selectExpr(
            "int(id) AS point", "0D AS x", "0D AS density"
        )

    bandwidth = extent.deviation * extent.count**-0.2
    grid = Bins(
        extent.low, (extent.high - extent.low) / (num_points - 1), num_points - 1
    )
    x = constant(grid.edges, "array<double>")[F.col("point")]

    nearest = F.rint((F.col(amount_col) - float(grid.start)) / float(grid.width)).cast(
        "int"
    )
    radius = math.ceil(_KERNEL_CUTOFF * bandwidth / grid.width)
    points_in_radius = F.sequence(
        F.greatest(nearest - radius, F.lit(0)),
        F.least(nearest + radius, F.lit(num_points - 1)),
    )
    z = (x - F.col(amount_col)) / bandwidth
    kernels_df = (
        df.dropna(subset=amount_col)
        .groupBy(amount_col)
        .agg(F.sum(_rows(weight)).alias("_rows"))
        .withColumn("point", F.explode(points_in_radius))
        .select("point", F.col("_rows") * F.exp(z * z * -0.5))
    )
    density = F.col("mass") / (extent.count * bandwidth * math.sqrt(math.tau))
    return _sum_per_bin(kernels_df, num_points, "point", "mass").select(
        "point",
        x.alias("x"),
        F.when(density >= _DENSITY_EPSILON, density).otherwise(0.0).alias("density"),
    )


def _rows(weight: str | None) -> Column:
    return F.col(weight) if weight else F.lit(1)


def _sum_per_bin(df: DataFrame, num_bins: int, bin_col: str, sum_col: str) -> DataFrame:
    """Sum (bin, value) rows by zero-based bin index, filling empty bins with zero."""
    zeros_df = df.sparkSession.range(num_bins, numPartitions=1).selectExpr(
        "int(id)", "0"
    )
    return (
        df.union(zeros_df)
        .toDF(bin_col, sum_col)
        .groupBy(bin_col)
        .agg(F.sum(sum_col).alias(sum_col))
    )
