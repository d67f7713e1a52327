"""Approximate queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidytill import schema
from tidytill.plans.approximate import sketches
from tidytill.plans.cleaning.parsing import parse_fields
from tidytill.sources.tables import (
    order_history,
    raw_orders,
    read_raw_orders_for_parsing,
)


def approx_measure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of the eight measures in a single pass."""
    return sketches.quartile_estimates(order_history(spark, data_dir), schema.MEASURES)


def approx_outlier_fence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high-value outliers per city and month using approximate quartiles."""
    return sketches.screen_for_outliers(
        order_history(spark, data_dir), ["city", "order_month"]
    )


def approx_price_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing and invalid prices with an approximate median."""
    return sketches.estimated_prices(read_raw_orders_for_parsing(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customer counts per city."""
    return sketches.customer_reach(order_history(spark, data_dir), "city")


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent customer IDs and product names (heavy hitters) in raw orders."""
    fields = ["customer_id", "product_name"]
    return sketches.frequent_values(
        parse_fields(raw_orders(spark, data_dir), fields), fields
    )
