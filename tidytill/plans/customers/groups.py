"""Customer metrics by segment, signup cohort and demographics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidytill.functions.dates import month_key, month_key_to_index
from tidytill.functions.money import from_cents
from tidytill.functions.numbers import percent
from tidytill.operators.ranking import rank_labels
from tidytill.operators.typical import counted_typical_values
from tidytill.plans.analysis import metrics
from tidytill.plans.customers.value import customer_totals, rfm_scores
from tidytill.rules import GUEST_ACCOUNT

DEMOGRAPHICS = ["age_group", "gender", "customer_tier"]
SHARED_ACCOUNTS = "Shared accounts"

# Each customer is assigned to the first segment that matches their RFM scores.
SEGMENTS = {
    "Champions": "recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4",
    "Loyal": "recency_score >= 3 AND frequency_score >= 3",
    "Big spenders": "recency_score >= 3 AND monetary_score >= 4",
    "Recent": "recency_score >= 3",
    "At risk": "frequency_score >= 4 OR monetary_score >= 4",
    "Cooling": "recency_score = 2",
    "Lapsed": "true",
}


def segment_customers(
    purchases: DataFrame, shared_accounts: Sequence[str] = (GUEST_ACCOUNT,)
) -> DataFrame:
    """Compute each customer's totals, RFM scores and ``segment`` from ``purchases``.

    ``shared_accounts`` do not represent individuals, so they get no scores and a separate segment.
    """
    segment = F.coalesce(
        *(F.when(F.expr(rule), name) for name, rule in SEGMENTS.items())
    )
    totals = customer_totals(purchases)
    is_shared = F.col("customer_id").isin(list(shared_accounts)).eqNullSafe(True)
    scored = rfm_scores(totals.filter(~is_shared)).withColumn("segment", segment)
    unscored = totals.filter(is_shared).withColumn("segment", F.lit(SHARED_ACCOUNTS))
    return scored.unionByName(unscored, allowMissingColumns=True)


def segment_summary(customers: DataFrame) -> DataFrame:
    """Summarize each segment's size, spend, loyalty and returns, ranked by descending revenue."""
    customer_count = F.count("*")
    order_count = F.sum("order_count")
    revenue_cents = F.sum("cents")

    def percent_of_total(metric: Column) -> Column:
        return percent(metric, F.sum(metric).over(Window.partitionBy()))

    segments = customers.groupBy("segment").agg(
        customer_count.alias("customer_count"),
        percent_of_total(customer_count).alias("customer_share_pct"),
        order_count.alias("order_count"),
        from_cents(revenue_cents).alias("revenue"),
        percent_of_total(revenue_cents).alias("revenue_share_pct"),
        from_cents(revenue_cents / order_count).alias("average_order_value"),
        F.avg("recency_days").alias("average_recency_days"),
        percent(F.count_if(F.col("order_count") > 1), customer_count).alias(
            "repeat_customer_pct"
        ),
        percent(F.sum("returned_orders"), order_count).alias("return_rate_pct"),
    )
    return rank_labels(segments, F.desc("revenue"), "segment")


def cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by signup cohort and months since signup."""
    # Aggregate to at most one row per customer and calendar month, regardless of order volume.
    customer_months = purchases.groupBy("customer_id", "order_month").agg(
        F.min("signup_date").alias("signup_date"), F.sum("cents").alias("cents")
    )
    customer_window = Window.partitionBy("customer_id")
    months_since_signup = month_key_to_index("order_month") - month_key_to_index(
        "cohort_month"
    )
    cohort_size = F.sum("first_orders").over(Window.partitionBy("cohort_month"))
    return (
        customer_months.withColumns(
            {
                "cohort_month": month_key(F.min("signup_date").over(customer_window)),
                "is_first": F.col("order_month")
                == F.min("order_month").over(customer_window),
            }
        )
        .groupBy("cohort_month", "order_month")
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if("is_first").alias("first_orders"),
            F.sum("cents").alias("cents"),
        )
        .select(
            "cohort_month",
            months_since_signup.alias("months_since_signup"),
            cohort_size.alias("cohort_size"),
            "active_customers",
            percent("active_customers", cohort_size).alias("retention_pct"),
            from_cents("cents").alias("revenue"),
        )
    )


def spending_by(orders: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate customers, spending, ratings and returns by ``keys`` as recorded on each order."""
    aggregates = orders.groupBy(*keys).agg(
        metrics.order_count(),
        metrics.customer_count(),
        metrics.revenue(),
        F.avg("rating").alias("average_rating"),
        metrics.return_rate_pct(),
    )
    medians = counted_typical_values(orders, keys, medians=["net_amount"])
    return aggregates.join(medians, keys, "left").select(
        *keys,
        "order_count",
        "customer_count",
        "revenue",
        F.col("net_amount").alias("median_order_value"),
        "average_rating",
        "return_rate_pct",
    )
