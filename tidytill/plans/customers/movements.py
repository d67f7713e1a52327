"""Customer lifecycle status, transitions and profile history.

Orders are pre-aggregated to one row per customer and month or day, so each customer's window
partition is bounded by the date range, regardless of how many orders they place.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidytill.functions.dates import month_key_to_index
from tidytill.functions.money import from_cents
from tidytill.functions.numbers import percent
from tidytill.plans.analysis import metrics


def monthly_flow(purchases_df: DataFrame) -> DataFrame:
    """Aggregate ``purchases`` into customer counts and revenue per month and ``status``.

    A customer is ``new`` in their first month, ``retained`` if they also ordered in the previous
    month, and otherwise ``won_back``.
    """
    month_index = month_key_to_index("order_month")
    month_gap = month_index - F.lag(month_index).over(
        Window.partitionBy("customer_id").orderBy("order_month")
    )
    status = (
        F.when(month_gap == 1, "retained")
        .when(month_gap > 1, "won_back")
        .otherwise("new")
    )
    month_cents = F.sum(F.sum("cents")).over(Window.partitionBy("order_month"))
    return (
        purchases_df.groupBy("customer_id", "order_month")
        .agg(F.sum("cents").alias("cents"))
        .withColumn("status", status)
        .groupBy("order_month", "status")
        .agg(
            F.count("*").alias("customer_count"),
            from_cents(F.sum("cents")).alias("revenue"),
            percent(F.sum("cents"), month_cents).alias("revenue_share_pct"),
        )
    )


def first_to_last_transitions(orders: DataFrame, label: str) -> DataFrame:
    """Count customers by first and last order label, with their share within each first label."""
    sort_key = F.struct("order_date", "order_id")
    transitions = orders.groupBy("customer_id").agg(
        F.min_by(label, sort_key).alias("from_label"),
        F.max_by(label, sort_key).alias("to_label"),
    )
    return _count_transitions(transitions, "customer_count")


def next_purchase_transitions(orders: DataFrame, label: str) -> DataFrame:
    """Count label transitions between each customer's consecutive purchase days.

    Each day takes the label of its highest-value order, with ties broken by the smallest label.
    """
    top_order_label = F.min(F.struct(-F.col("net_amount"), label))[label]
    previous_label = F.lag("to_label").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    transitions = (
        orders.dropna(subset=label)
        .groupBy("customer_id", F.to_date("order_date").alias("day"))
        .agg(top_order_label.alias("to_label"))
        .withColumn("from_label", previous_label)
        .dropna(subset="from_label")
    )
    return _count_transitions(transitions, "move_count")


def profile_history(orders: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history of ``attributes``, with one row per customer and ``version``.

    Each day takes the attributes of its last order, and any change starts a new version. A version
    is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive, null for the current
    version). Its totals include all orders placed on the days it covers.
    """
    window = Window.partitionBy("customer_id").orderBy("day")
    has_changed = ~F.col("profile").eqNullSafe(F.lag("profile").over(window))
    last_order = F.max(
        F.struct("order_date", "order_id", F.struct(*attributes).alias("profile"))
    )
    return (
        orders.groupBy("customer_id", F.to_date("order_date").alias("day"))
        .agg(
            last_order["profile"].alias("profile"),
            metrics.order_count(),
            metrics.revenue_cents(),
        )
        .withColumn("version", F.count_if(has_changed).over(window).cast("int"))
        .groupBy("customer_id", "version", "profile")
        .agg(
            F.min("day").alias("day"),
            F.sum("order_count").alias("orders"),
            F.sum("cents").alias("cents"),
        )
        .select(
            "customer_id",
            "version",
            "profile.*",
            F.col("day").alias("valid_from"),
            F.lead("day").over(window).alias("valid_to"),
            F.col("orders").alias("order_count"),
            from_cents("cents").alias("revenue"),
        )
    )


def _count_transitions(transitions: DataFrame, count_col: str) -> DataFrame:
    return (
        transitions.groupBy("from_label", "to_label")
        .agg(F.count("*").alias(count_col))
        .withColumn(
            "share_pct",
            percent(count_col, F.sum(count_col).over(Window.partitionBy("from_label"))),
        )
    )
