"""Order metrics grouped by label (dimension) columns. Null labels never form a group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.functions.aggregates import safe_corr
from tidytill.functions.money import from_cents
from tidytill.functions.numbers import percent, round_half_even
from tidytill.operators.cube import cube_with_distinct
from tidytill.operators.dedup import top_per_key
from tidytill.operators.ranking import rank_labels
from tidytill.plans.analysis import metrics
from tidytill.runtime.workspace import checkpoint

CUBE_DIMENSIONS = ("order_month", "product_category", "city", "channel")


class LabelTotals:
    """Single-pass aggregates for several labels, which breakdowns accept in place of orders."""

    def __init__(self, orders: DataFrame, labels: Sequence[str]):
        per_label = orders.groupingSets([[label] for label in labels], *labels)
        self.rows = checkpoint(per_label.agg(*_order_aggregates()))


Orders = DataFrame | LabelTotals


def revenue_by_month(orders: Orders) -> DataFrame:
    """Return revenue for each month with orders, in chronological order."""
    return rank_labels(_totals(orders, "order_month", "revenue"), "order_month")


def revenue_by(orders: Orders, label: str) -> DataFrame:
    """Return revenue grouped by ``label``, in descending order."""
    return _rank_by_metric("revenue", _totals(orders, label, "revenue"))


def order_shares(orders: Orders, label: str) -> DataFrame:
    """Return order counts per label, descending, with shares rounded for reports and pie charts."""
    share = percent("order_count", F.expr("sum(order_count) OVER ()"))
    shares = _totals(orders, label, "order_count").withColumns(
        {
            "share_pct": round_half_even(share),
            "pie_pct": round_half_even(share, decimals=1),
        }
    )
    return _rank_by_metric("order_count", shares)


def return_rates(orders: Orders, label: str) -> DataFrame:
    """Compute the percentage of orders returned per label, in descending order."""
    rates = _totals(
        orders, label, "order_count", "returned_orders", _rounded("return_rate_pct")
    )
    return _rank_by_metric("return_rate_pct", rates)


def average_order_values(orders: Orders, label: str) -> DataFrame:
    """Return the mean net amount per label, in descending order."""
    means = _totals(orders, label, "order_count", _rounded("average_order_value"))
    return _rank_by_metric("average_order_value", means)


def average_ratings(orders: Orders, label: str) -> DataFrame:
    """Return the mean rating per label, in descending order."""
    means = _totals(orders, label, "order_count", _rounded("average_rating"))
    return _rank_by_metric("average_rating", means)


def top_products(orders: DataFrame, label: str, count: int) -> DataFrame:
    """Return each label's top ``count`` products by revenue, with their share of its revenue."""
    product_totals = (
        orders.dropna(subset=[label, "product_name"])
        .groupBy(label, "product_name")
        .agg(metrics.order_count(), metrics.revenue())
    )
    label_totals = _aggregate_by_label(
        orders, label, metrics.revenue().alias("label_revenue")
    )
    return (
        top_per_key(
            product_totals,
            [label],
            [F.desc("revenue"), "product_name"],
            count,
            "position",
        )
        .join(label_totals, label)
        .withColumn("share_pct", percent("revenue", "label_revenue"))
        .select(
            label, "position", "product_name", "order_count", "revenue", "share_pct"
        )
    )


def discount_bands(orders: DataFrame, width: int = 10) -> DataFrame:
    """Aggregate quantity, order value and return rate by category and discount band.

    Discounts are bucketed by rounding up to a multiple of ``width``.
    """
    band = (
        (F.ceil(F.col("discount_pct") / width) * width)
        .cast("int")
        .alias("discount_band")
    )
    band_metrics = orders.groupBy("product_category", band).agg(
        metrics.order_count(),
        F.avg("quantity").alias("average_quantity"),
        metrics.average_order_value(),
        metrics.return_rate_pct(),
    )
    correlation = safe_corr("discount_pct", "net_amount").alias("category_correlation")
    return band_metrics.join(
        _aggregate_by_label(orders, "product_category", correlation), "product_category"
    )


def cube(orders: DataFrame) -> DataFrame:
    """Cube order count, exact customer count, returns and revenue over ``CUBE_DIMENSIONS``."""
    sums = [metrics.order_count(), metrics.returned_orders(), metrics.revenue_cents()]
    totals = cube_with_distinct(
        orders, CUBE_DIMENSIONS, sums, "customer_id", "customer_count"
    )
    return totals.select(
        "level",
        *CUBE_DIMENSIONS,
        "order_count",
        "customer_count",
        "returned_orders",
        from_cents("cents").alias("revenue"),
    )


def _order_aggregates() -> list[Column]:
    return [
        metrics.order_count(),
        metrics.returned_orders(),
        metrics.return_rate_pct(),
        metrics.revenue(),
        metrics.average_order_value(),
        F.avg("rating").alias("average_rating"),
    ]


def _totals(orders: Orders, label: str, *columns: Column | str) -> DataFrame:
    """Select ``columns`` from the per-label ``_order_aggregates``.

    When ``orders`` is a DataFrame, Spark prunes the unselected aggregates.
    """
    if isinstance(orders, LabelTotals):
        return orders.rows.filter(F.isnotnull(label)).select(label, *columns)
    return _aggregate_by_label(orders, label, *_order_aggregates()).select(
        label, *columns
    )


def _rounded(name: str) -> Column:
    return round_half_even(F.col(name)).alias(name)


def _aggregate_by_label(
    orders: DataFrame, label: str, *aggregates: Column
) -> DataFrame:
    return orders.filter(F.isnotnull(label)).groupBy(label).agg(*aggregates)


def _rank_by_metric(metric: str, summary: DataFrame) -> DataFrame:
    """Rank by ``metric`` descending, breaking ties by label (the first column) ascending."""
    return rank_labels(summary, F.desc(metric), summary.columns[0])
