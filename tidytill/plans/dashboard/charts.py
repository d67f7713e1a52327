"""Chart datasets. Each has a bounded size, regardless of the number of orders."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.operators.distribution import Bins, Extent, histogram, kernel_density
from tidytill.operators.sampling import sample_rows
from tidytill.plans.analysis import breakdowns, metrics
from tidytill.runtime.workspace import checkpoint

HISTOGRAM_BINS = 25
DENSITY_POINTS = 200
SCATTER_SIZE = 350
SCATTER_SEED = 42
PANEL_LABELS = ("product_category", "order_month", "payment_method")


@dataclass(frozen=True)
class OrderValues:
    """Order values and their extent, shared by the distribution charts."""

    rows: DataFrame
    extent: Extent
    weight: str | None = None

    @classmethod
    def of(cls, orders: DataFrame) -> "OrderValues":
        """Wrap unaggregated orders for a single chart, which rescans them."""
        return cls(orders, Extent.of(orders, "net_amount"))

    @classmethod
    def counted(cls, orders: DataFrame) -> "OrderValues":
        """Checkpoint order counts per value so multiple charts share one scan of the orders."""
        counts = checkpoint(orders.groupBy("net_amount").agg(metrics.order_count()))
        return cls(
            counts, Extent.of(counts, "net_amount", "order_count"), "order_count"
        )

    def histogram(self) -> DataFrame:
        """Count orders in equal-width bins between the minimum and maximum order value."""
        return self._binned(Bins.equal_width(self.extent, HISTOGRAM_BINS))

    def round_histogram(self) -> DataFrame:
        """Count orders per bin, using a rounded bin width for readable axis labels."""
        return self._binned(Bins.round_width(self.extent, HISTOGRAM_BINS))

    def density(self) -> DataFrame:
        """Compute a kernel density estimate of order values; ``scaled`` overlays ``histogram``."""
        extent = self.extent
        histogram_area = float(
            extent.count * (extent.high - extent.low) / HISTOGRAM_BINS
        )
        curve = kernel_density(
            self.rows, "net_amount", extent, DENSITY_POINTS, self.weight
        )
        return curve.withColumn("scaled", F.col("density") * histogram_area)

    def _binned(self, bins: Bins) -> DataFrame:
        binned = histogram(self.rows, "net_amount", bins, self.weight)
        return binned.withColumnRenamed("count", "order_count")


def scatter_points(orders: DataFrame) -> DataFrame:
    """Sample orders deterministically to plot age vs. order value, coloured by tier or discount."""
    points = orders.select(
        "order_id", "age", "net_amount", "customer_tier", "discount_pct"
    )
    return sample_rows(points, "order_id", SCATTER_SIZE, SCATTER_SEED)


def scatter_grid(orders: DataFrame) -> DataFrame:
    """Compute order count and average discount by tier, age and equal-width order value bin."""
    extent = Extent.of(orders, "net_amount")
    value_bin = (
        Bins.equal_width(extent, HISTOGRAM_BINS).index("net_amount").alias("value_bin")
    )
    return orders.groupBy("customer_tier", "age", value_bin).agg(
        metrics.order_count(), F.avg("discount_pct").alias("average_discount_pct")
    )


def panels(totals: breakdowns.LabelTotals, order_values: OrderValues) -> DataFrame:
    """Union the data for the four summary panels into one long-format table."""
    null_edges = ("double(NULL) AS bin_low", "double(NULL) AS bin_high")

    def to_panel_rows(panel: str, breakdown: DataFrame) -> DataFrame:
        label, value = breakdown.columns[:2]
        return breakdown.selectExpr(
            f"'{panel}' AS panel",
            "position",
            f"{label} AS label",
            *null_edges,
            f"{value} AS value",
        )

    return reduce(
        DataFrame.union,
        [
            to_panel_rows(
                "category_revenue", breakdowns.revenue_by(totals, "product_category")
            ),
            to_panel_rows("monthly_revenue", breakdowns.revenue_by_month(totals)),
            to_panel_rows(
                "payment_counts", breakdowns.order_shares(totals, "payment_method")
            ),
            order_values.round_histogram().selectExpr(
                "'order_values'",
                "bin + 1",
                "NULL",
                "bin_low",
                "bin_high",
                "order_count",
            ),
        ],
    )
