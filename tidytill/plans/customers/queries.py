"""Customer analysis queries over the order history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidytill.functions.money import from_cents
from tidytill.plans.customers import affinity, groups, job, movements, value
from tidytill.runtime.workspace import scratch_path
from tidytill.sources.tables import order_history, table_path


def customer_analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full customer analysis job in a scratch directory and return its segments."""
    orders_path = table_path(data_dir, "order_history")
    return job.run_customer_analysis(
        spark, orders_path, scratch_path(spark, "customers")
    )


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime revenue, return rate, favourite category and order interval per customer."""
    return value.lifetime_value(value.daily_purchases(order_history(spark, data_dir)))


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return value.rfm_scores(
        value.customer_totals(_load_purchases(spark, data_dir))
    ).select(
        "customer_id",
        "recency_days",
        "order_count",
        from_cents("cents").alias("revenue"),
        "recency_score",
        "frequency_score",
        "monetary_score",
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by revenue and compute their cumulative revenue share."""
    return value.concentration(order_history(spark, data_dir))


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly active customers and spend for each signup-month cohort."""
    return groups.cohort_retention(_load_purchases(spark, data_dir))


def demographic_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend, ratings and returns by age group, gender and tier."""
    return groups.spending_by(order_history(spark, data_dir), groups.DEMOGRAPHICS)


def monthly_customer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly customers and revenue by status: new, retained or won back."""
    return movements.monthly_flow(_load_purchases(spark, data_dir))


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tier transitions between each customer's first and last order."""
    return movements.first_to_last_transitions(
        order_history(spark, data_dir), "customer_tier"
    )


def category_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count category transitions between each customer's consecutive purchase days."""
    return movements.next_purchase_transitions(
        order_history(spark, data_dir), "product_category"
    )


def customer_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each customer's city and tier for point-in-time lookups."""
    return movements.profile_history(
        order_history(spark, data_dir), ["city", "customer_tier"]
    )


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product, return the top five other products its customers buy, ranked by lift."""
    return affinity.top_partners_by_lift(order_history(spark, data_dir))


def _load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return value.purchases(order_history(spark, data_dir))
