"""Analysis queries over the order history table in a data directory.

Queries that produce files write them to a scratch directory; use ``job`` to set the output path.
"""

from pyspark.sql import DataFrame, SparkSession

from tidytill import schema
from tidytill.operators import statistics
from tidytill.operators.outliers import trim_outliers_iteratively
from tidytill.operators.ranking import rank_rows
from tidytill.operators.variance import analysis_of_variance
from tidytill.plans.analysis import breakdowns, bridge, job, outliers, trends
from tidytill.runtime.parallelism import run_concurrently
from tidytill.runtime.workspace import scratch_path
from tidytill.sources.csv_files import (
    publish_summary,
    write_sorted_csv,
    write_summary_csv,
)
from tidytill.sources.tables import order_history, table_path


def eda_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis job and return its summary row."""
    orders_path = table_path(data_dir, "order_history")
    return job.run_analysis(spark, orders_path, scratch_path(spark, "analysis"))


def describe_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles for the eight measures."""
    stats_df = statistics.describe(order_history(spark, data_dir), schema.MEASURES)
    write_summary_csv(stats_df, scratch_path(spark, "statistics_csv"))
    return stats_df


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Pearson correlation matrix of the eight measures."""
    matrix_df = statistics.correlation_matrix(
        order_history(spark, data_dir), schema.MEASURES
    )
    write_summary_csv(matrix_df, scratch_path(spark, "correlations_csv"))
    return matrix_df


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders above the upper IQR fence, ranked by net amount descending."""
    orders = order_history(spark, data_dir)
    fence = outliers.order_value_fence(orders)
    outliers_df = outliers.filter_above_fence(orders, fence)
    sort_order = outliers.outlier_sort_order()
    ranked_df, _ = run_concurrently(
        spark,
        lambda: rank_rows(outliers_df, *sort_order),
        lambda: write_sorted_csv(
            outliers_df, scratch_path(spark, "outliers_csv"), *sort_order
        ),
    )
    return ranked_df.select("position", fence["upper_fence"], *schema.CLEAN_COLUMNS)


def order_value_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, mean order value, the IQR fence and outlier rate, with display strings."""
    orders = order_history(spark, data_dir)
    return outliers.compute_kpis(orders, outliers.order_value_fence(orders))


def category_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order value outliers using a separate IQR fence for each category."""
    return outliers.fences_per_category(order_history(spark, data_dir))


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize order value per category after iteratively trimming outliers until none remain."""
    trimmed_stats = trim_outliers_iteratively(
        order_history(spark, data_dir), "net_amount", "product_category"
    )
    return trimmed_stats.withColumnsRenamed(
        {"kept_rows": "kept_orders", "removed_rows": "removed_orders"}
    )


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per month, in chronological order."""
    return _publish_breakdown(
        breakdowns.revenue_by_month(order_history(spark, data_dir))
    )


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per product category, in descending order."""
    return _publish_breakdown(
        breakdowns.revenue_by(order_history(spark, data_dir), "product_category")
    )


def city_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per city, in descending order."""
    return _publish_breakdown(
        breakdowns.revenue_by(order_history(spark, data_dir), "city")
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and share per payment method, in descending order."""
    return _publish_breakdown(
        breakdowns.order_shares(order_history(spark, data_dir), "payment_method")
    )


def channel_return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate per sales channel, in descending order."""
    return breakdowns.return_rates(order_history(spark, data_dir), "channel")


def tier_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean order value per customer tier, in descending order."""
    return breakdowns.average_order_values(
        order_history(spark, data_dir), "customer_tier"
    )


def category_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating per product category, in descending order."""
    return breakdowns.average_ratings(
        order_history(spark, data_dir), "product_category"
    )


def top_products_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue in each city."""
    return breakdowns.top_products(order_history(spark, data_dir), "city", count=5)


def discount_band_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order value, quantity and return rate by category and discount band."""
    return breakdowns.discount_bands(order_history(spark, data_dir))


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of order metrics by month, category, city and channel, with all subtotals."""
    return breakdowns.cube(order_history(spark, data_dir))


def category_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue, growth rates and seasonality per category, including empty months."""
    return trends.category_trend(order_history(spark, data_dir))


def monthly_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics and the top category, city and payment method for each month."""
    return trends.summary_per_month(order_history(spark, data_dir))


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose monthly year-over-year revenue change by volume, price, discount and product."""
    return bridge.year_on_year(order_history(spark, data_dir))


def group_difference_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a one-way ANOVA on order value, rating and returns for each categorical factor."""
    factors = [
        *("gender", "age_group", "city", "customer_tier"),
        *("product_category", "payment_method", "channel", "order_month"),
    ]
    measures = ["net_amount", "rating", "returned"]
    anova_df = analysis_of_variance(order_history(spark, data_dir), factors, measures)
    return anova_df.withColumnRenamed("row_count", "order_count")


def _publish_breakdown(breakdown: DataFrame) -> DataFrame:
    path = scratch_path(breakdown.sparkSession, "breakdown_csv")
    return publish_summary(breakdown, path, "position")
