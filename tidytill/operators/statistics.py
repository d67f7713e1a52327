"""Descriptive statistics and correlations of numeric columns."""

import math
from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidytill.functions.literals import quoted, create_literal_df
from tidytill.functions.numbers import round_half_even
from tidytill.operators.profile import summarize_each
from tidytill.operators.quantiles import exact_quantiles
from tidytill.runtime.parallelism import run_concurrently

_MOMENTS = {
    "count": "count",
    "mean": "avg",
    "std": "stddev_samp",
    "min": "min",
    "max": "max",
}
_QUARTILES = {"25%": 0.25, "50%": 0.5, "75%": 0.75}
_STATISTICS = ("count", "mean", "std", "min", *_QUARTILES, "max")

# Unrounded values, keyed by row label and then by column name.
Matrix = dict[str, dict[str, float | None]]


def describe(df: DataFrame, columns: Sequence[str], decimals: int = 2) -> DataFrame:
    """Return ``descriptive_statistics`` as a DataFrame with one row per ``statistic``."""
    stats = descriptive_statistics(df, columns)
    return labelled_matrix(df.sparkSession, "statistic", stats, columns, decimals)


def correlation_matrix(
    df: DataFrame, columns: Sequence[str], decimals: int = 2
) -> DataFrame:
    """Return ``correlations`` as a DataFrame with one row per ``measure``."""
    return labelled_matrix(
        df.sparkSession, "measure", correlations(df, columns), columns, decimals
    )


def descriptive_statistics(df: DataFrame, columns: Sequence[str]) -> Matrix:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per column."""

    def moment_exprs(name: str) -> list[str]:
        return [
            f"double({function}(`{name}`)) AS {label}"
            for label, function in _MOMENTS.items()
        ]

    moment_rows, quartile_rows = run_concurrently(
        df.sparkSession,
        summarize_each(df, columns, "column_name", moment_exprs).collect,
        lambda: exact_quantiles(df, columns, list(_QUARTILES.values())).collect(),
    )
    stats = dict.fromkeys(_STATISTICS)
    for label in _MOMENTS:
        stats[label] = {row["column_name"]: row[label] for row in moment_rows}
    for index, label in enumerate(_QUARTILES):
        stats[label] = {
            row["column_name"]: row["values"][index] for row in quartile_rows
        }
    return stats


def correlations(
    df: DataFrame,
    columns: Sequence[str],
    means: Mapping[str, float | None] | None = None,
) -> Matrix:
    """Compute Pearson correlations over pairwise-complete rows; null for a constant column.

    Values and cross-products are summed in a single pass, grouped by null pattern. Values are
    first centered on their ``means`` to avoid catastrophic cancellation. If ``means`` is omitted,
    computing them takes an extra pass.
    """
    if means is None:
        means = (
            df.agg(*(F.avg(quoted(name)).alias(name) for name in columns))
            .first()
            .asDict()
        )
    indices = range(len(columns))
    pairs = list(combinations_with_replacement(indices, 2))
    centered = (
        F.col(quoted(name)).cast("double") - (means[name] or 0.0) for name in columns
    )
    null_pattern_stats = (
        df.select(*centered)
        .toDF(*(f"x{i}" for i in indices))
        .groupBy(*(F.isnull(f"x{i}") for i in indices))
        .agg(
            F.count("*").alias("rows"),
            *(
                F.expr(f"{f}(x{i}) AS {f}_{i}")
                for i in indices
                for f in ("sum", "min", "max")
            ),
            *(F.expr(f"sum(x{i} * x{j}) AS sum_{i}_{j}") for i, j in pairs),
        )
        .collect()
    )
    matrix = {name: {} for name in columns}
    for i, j in pairs:
        pair_stats = [
            row for row in null_pattern_stats if row[f"sum_{i}_{j}"] is not None
        ]
        matrix[columns[i]][columns[j]] = matrix[columns[j]][columns[i]] = _pearson(
            pair_stats, i, j
        )
    return matrix


def _pearson(stats: Sequence[Row], x: int, y: int) -> float | None:
    def sum_field(name: str) -> float:
        return math.fsum(row[name] for row in stats)

    def has_variance(i: int) -> bool:
        return min(row[f"min_{i}"] for row in stats) < max(
            row[f"max_{i}"] for row in stats
        )

    def comoment(i: int, j: int) -> float:
        return sum_field(f"sum_{i}_{j}") - sum_field(f"sum_{i}") * sum_field(
            f"sum_{j}"
        ) / sum_field("rows")

    if not (stats and has_variance(x) and has_variance(y)):
        return None
    denominator_sq = comoment(x, x) * comoment(y, y)
    return comoment(x, y) / math.sqrt(denominator_sq) if denominator_sq > 0 else None


def labelled_matrix(
    spark: SparkSession,
    label: str,
    matrix: Matrix,
    columns: Sequence[str],
    decimals: int = 2,
) -> DataFrame:
    """Convert a matrix to a rounded DataFrame with row labels in the first column, ``label``."""
    rows = [{label: name, **values} for name, values in matrix.items()]
    schema = ", ".join([f"{label} string", *(f"`{name}` double" for name in columns)])
    return create_literal_df(spark, rows, schema).withColumns(
        {name: round_half_even(F.col(name), decimals) for name in columns}
    )
