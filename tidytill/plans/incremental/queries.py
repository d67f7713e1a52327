"""Queries that run the incremental jobs on a data directory, each into a new scratch table."""

from pyspark.sql import DataFrame, SparkSession

from tidytill import schema
from tidytill.plans.incremental import job
from tidytill.plans.incremental.versions import summarize_column_changes
from tidytill.runtime.workspace import scratch_path
from tidytill.sources.tables import order_history, order_updates, table_path


def clean_monthly_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean each monthly load independently and append it to a single table."""
    raw_path = table_path(data_dir, "raw_orders")
    return job.run_monthly_loads(
        spark, raw_path, scratch_path(spark, "loads"), data_dir
    )


def merge_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order history with new and corrected orders upserted."""
    merged = job.run_merge(
        spark, *_history_and_feed_paths(data_dir), scratch_path(spark, "orders")
    )
    return merged.select(*schema.CLEAN_COLUMNS, "update_id", "action")


def append_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders added to the history by an insert-only merge of the change feed."""
    orders = job.run_append(
        spark, *_history_and_feed_paths(data_dir), scratch_path(spark, "orders")
    )
    return orders.filter("update_id IS NOT NULL").select(
        *schema.CLEAN_COLUMNS, "update_id"
    )


def refresh_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly revenue before and after the change feed to show restated months."""
    table_dir = scratch_path(spark, "monthly_revenue")
    return job.run_revenue_refresh(spark, *_history_and_feed_paths(data_dir), table_dir)


def correction_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the per-column changes that a merge would make to the order history."""
    return summarize_column_changes(
        order_updates(spark, data_dir), order_history(spark, data_dir)
    )


def _history_and_feed_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, "order_history"), table_path(data_dir, "order_updates")
