"""Queries that run each streaming job over all available input, writing to a new scratch path."""

from pyspark.sql import DataFrame, SparkSession

from tidytill.runtime.workspace import scratch_path
from tidytill.sources.tables import order_history, spellings, table_path
from tidytill.streaming import order_updates, raw_orders


def stream_standardize_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse incoming raw orders and quarantine invalid rows."""
    paths = _get_stream_paths(spark, data_dir, "raw_orders")
    return raw_orders.StandardizationStream(
        spark, *paths, spellings(spark, data_dir)
    ).catch_up()


def stream_dedup_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate orders, keeping the earliest record of each even if it arrives late."""
    return raw_orders.DeduplicationStream(
        spark, *_get_stream_paths(spark, data_dir, "raw_orders")
    ).catch_up()


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data quality metrics for incoming raw orders by date received."""
    paths = _get_stream_paths(spark, data_dir, "raw_orders")
    return raw_orders.DailyQualityStream(
        spark, *paths, spellings(spark, data_dir)
    ).catch_up()


def stream_fill_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in incoming raw orders from the order history."""
    paths = _get_stream_paths(spark, data_dir, "raw_orders")
    reference_data = spellings(spark, data_dir), order_history(spark, data_dir)
    return raw_orders.ImputationStream(spark, *paths, *reference_data).catch_up()


def stream_customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each customer's most frequent labels and median age as raw orders arrive."""
    paths = _get_stream_paths(spark, data_dir, "raw_orders")
    return raw_orders.CustomerProfileStream(
        spark, *paths, spellings(spark, data_dir)
    ).catch_up()


def stream_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate revenue by month and category from new and updated orders."""
    return order_updates.RevenueStream(
        spark, *_get_stream_paths(spark, data_dir, "order_updates")
    ).catch_up()


def stream_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate per channel over sliding seven-day windows."""
    paths = _get_stream_paths(spark, data_dir, "order_updates")
    return order_updates.ReturnRateStream(spark, *paths).catch_up()


def stream_outlier_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on each order version whose net amount exceeds the historical upper IQR fence."""
    paths = _get_stream_paths(spark, data_dir, "order_updates")
    return order_updates.OutlierAlertStream(
        spark, *paths, order_history(spark, data_dir)
    ).catch_up()


def _get_stream_paths(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[str, str]:
    return table_path(data_dir, table_name), scratch_path(spark, "stream")
