"""Customer models: behavioural segmentation and churn prediction."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.functions.dates import month_key_to_index
from tidytill.operators.additive_model import predict_probability
from tidytill.operators.clustering import k_means, standardize
from tidytill.plans.analysis import metrics
from tidytill.plans.customers.value import customer_totals, purchases
from tidytill.rules import GUEST_ACCOUNT
from tidytill.runtime.workspace import stage

CHURN_MONTHS = 6

# Half-life of the exponential decay applied to monthly order counts in the ``pace`` feature.
_HALF_LIFE_MONTHS = 6


def behaviour_clusters(orders: DataFrame, k: int = 5) -> DataFrame:
    """Assign each customer a k-means ``cluster`` by frequency, order value, discount and recency.

    Order counts and values are log-transformed so a few heavy buyers do not dominate the clusters.
    """
    averages = metrics.average_order_value(), F.avg("discount_pct").alias(
        "average_discount_pct"
    )
    customers = customer_totals(purchases(orders), *averages).drop(
        "cents", "returned_orders"
    )
    features = {
        "frequency": F.log1p("order_count"),
        "spend": F.log1p(F.greatest("average_order_value", F.lit(0))),
        "discount": F.col("average_discount_pct"),
        "recency": F.col("recency_days"),
    }
    scaled = standardize(customers.withColumns(features), list(features))
    cluster = k_means(scaled, list(features), k, row_id="customer_id")
    return scaled.select(*customers.columns, cluster.alias("cluster"))


def churn_risk(orders: DataFrame) -> DataFrame:
    """Predict each existing customer's probability of not ordering in the table's last six months.

    Features use only orders before that window, and the model is trained on the same task shifted
    back six months. The probability defaults to 0.5 when there is too little history to train on.
    """
    (last_month,) = orders.agg(
        F.zeroifnull(month_key_to_index(F.max("order_month")))
    ).first()
    cutoff_month = last_month - CHURN_MONTHS + 1
    monthly_counts = stage(
        orders.filter(F.col("customer_id") != GUEST_ACCOUNT)
        .groupBy("customer_id", month_key_to_index("order_month").alias("month"))
        .agg(metrics.order_count()),
        "monthly",
    )
    features = [F.least("silent_months", F.lit(18)), F.rint(2 * F.log2("pace"))]
    scored = predict_probability(
        _features_as_of(monthly_counts, cutoff_month - CHURN_MONTHS),
        _features_as_of(monthly_counts, cutoff_month),
        features,
        "churned",
        "estimate",
    )
    probability = (
        "least(greatest(coalesce(estimate, 0.5), 0.001), 0.999) AS churn_probability"
    )
    return scored.selectExpr("customer_id", "earlier_orders", "churned", probability)


def _features_as_of(monthly_counts: DataFrame, cutoff_month: int) -> DataFrame:
    """Build pre-cutoff customer features and the ``churned`` label for the window that follows."""
    months_ago = cutoff_month - F.col("month")

    def before_cutoff(value: Column) -> Column:
        return F.when(months_ago > 0, value)

    # Integer weights keep ``pace`` deterministic regardless of summation order.
    weight = F.ceil(1024 * F.pow(0.5, months_ago / _HALF_LIFE_MONTHS))
    return (
        monthly_counts.groupBy("customer_id")
        .agg(
            F.sum(before_cutoff(F.col("order_count"))).alias("earlier_orders"),
            F.min(before_cutoff(months_ago)).alias("silent_months"),
            F.sum(before_cutoff(weight * F.col("order_count"))).alias("pace"),
            (~F.bool_or(months_ago.between(1 - CHURN_MONTHS, 0)))
            .cast("int")
            .alias("churned"),
        )
        .dropna(subset="earlier_orders")
    )
