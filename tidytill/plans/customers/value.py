"""Customer lifetime value, RFM scores and revenue concentration.

A shared account, such as guest checkout, can heavily skew the data. Orders are therefore always
pre-aggregated per customer, and per day or category where needed, before shuffling by customer.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidytill.functions.aggregates import argmax_label
from tidytill.functions.money import from_cents, to_cents
from tidytill.functions.numbers import floor_divide, percent
from tidytill.operators.quantiles import order_statistics
from tidytill.operators.ranking import running_totals
from tidytill.plans.analysis import metrics
from tidytill.runtime.workspace import checkpoint_with_aggregates

SCORE_LEVELS = 5


def purchases(orders: DataFrame) -> DataFrame:
    """Add a ``day`` column and additive measures that can be summed at any grain."""
    return orders.withColumns(
        {
            "day": F.to_date("order_date"),
            "order_count": F.lit(1),
            "returned_orders": F.expr("int(returned <=> 1)"),
            "cents": F.zeroifnull(to_cents("net_amount")),
        }
    )


def daily_purchases(orders: DataFrame) -> DataFrame:
    """Pre-aggregate ``purchases`` by customer, day and category for reuse across metrics."""
    return (
        purchases(orders)
        .groupBy("customer_id", "day", "order_month", "product_category")
        .agg(F.min("signup_date").alias("signup_date"), *_purchase_aggregates())
    )


def _purchase_aggregates() -> list[Column]:
    return [
        F.sum(name).alias(name) for name in ("order_count", "returned_orders", "cents")
    ]


def customer_totals(purchases_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Sum ``purchases`` per customer, compute any ``extra_aggs`` and checkpoint the result.

    ``recency_days`` counts the days from the customer's last order to the table's last order.
    """
    last_day = F.unix_date(F.max("day")).alias("last_day")
    totals, stats = checkpoint_with_aggregates(
        purchases_df.groupBy("customer_id").agg(
            last_day, *_purchase_aggregates(), *extra_aggs
        ),
        last_day=F.coalesce(F.max("last_day"), F.lit(0)),
    )
    return totals.withColumn(
        "recency_days", stats["last_day"] - F.col("last_day")
    ).drop("last_day")


def lifetime_value(daily_purchases_df: DataFrame) -> DataFrame:
    """Compute revenue, returns, favourite category and order interval from ``daily_purchases``."""
    # Rows and gaps per customer are bounded by the date range, regardless of order volume.
    partitioned_df = daily_purchases_df.repartition("customer_id")
    previous_day = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    category_cents = F.sum("cents").over(
        Window.partitionBy("customer_id", "product_category")
    )
    order_count = F.sum("order_count")
    cents = F.sum("cents")
    return (
        partitioned_df.withColumn("category_cents", category_cents)
        .withColumn("gap", F.datediff("day", previous_day))
        .groupBy("customer_id")
        .agg(
            order_count.alias("order_count"),
            from_cents(cents).alias("revenue"),
            from_cents(cents / order_count).alias("average_order_value"),
            percent(F.sum("returned_orders"), order_count).alias("return_rate_pct"),
            F.min("day").alias("first_order_day"),
            F.max("day").alias("last_order_day"),
            argmax_label("product_category", "category_cents").alias(
                "favorite_category"
            ),
            F.expr("sort_array(collect_list(gap) FILTER (WHERE gap > 0))").alias(
                "gaps"
            ),
        )
        .withColumn(
            "median_gap_days",
            F.expr(
                "(get(gaps, (size(gaps) - 1) DIV 2) + get(gaps, size(gaps) DIV 2)) / 2"
            ),
        )
        .drop("gaps")
    )


def rfm_scores(totals: DataFrame) -> DataFrame:
    """Add recency, frequency and monetary scores from 1 to 5 to ``customer_totals``.

    Scores start at 1 and increase by one for each quintile of customers ranked strictly lower.
    Comparing each value against the four quintile cutoffs avoids a global ranking.
    """
    metric_exprs = {
        "recency_score": "-recency_days",
        "frequency_score": "order_count",
        "monetary_score": "cents",
    }

    def get_cutoff_indices(count: Column) -> list[Column]:
        return [
            floor_divide(count * level - 1, SCORE_LEVELS)
            for level in range(1, SCORE_LEVELS)
        ]

    metrics_df = totals.selectExpr(
        *(f"{expr} AS {name}" for name, expr in metric_exprs.items())
    )
    cutoff_rows = order_statistics(
        metrics_df, list(metric_exprs), get_cutoff_indices
    ).collect()
    cutoffs = {row["column_name"]: row["values"] for row in cutoff_rows}

    def build_score_expr(name: str) -> str:
        indicators = (
            f"int({metric_exprs[name]} > {int(cutoff)})"
            for cutoff in cutoffs.get(name, ())
        )
        return f"{' + '.join(['1', *indicators])} AS {name}"

    return totals.selectExpr("*", *map(build_score_expr, metric_exprs))


def concentration(orders: DataFrame) -> DataFrame:
    """Rank customers by descending revenue and add cumulative revenue and revenue share."""
    totals, stats = checkpoint_with_aggregates(
        orders.groupBy("customer_id").agg(metrics.revenue_cents()),
        cents=F.coalesce(F.sum("cents"), F.lit(0)),
    )
    ranked = running_totals(
        totals,
        [F.desc("cents"), "customer_id"],
        {"position": F.lit(1), "so_far": F.col("cents")},
    )
    return ranked.select(
        "customer_id",
        from_cents("cents").alias("revenue"),
        "position",
        from_cents("so_far").alias("cumulative_revenue"),
        percent("so_far", F.lit(stats["cents"])).alias("cumulative_pct"),
    )
