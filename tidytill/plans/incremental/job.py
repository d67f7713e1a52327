"""Incremental jobs. Each reads its inputs, updates a target table and returns the stored data."""

from pyspark.sql import DataFrame, SparkSession

from tidytill import schema
from tidytill.operators.joins import lookup_join
from tidytill.plans.incremental.monthly_loads import MonthlyLoads
from tidytill.plans.incremental.order_tables import (
    FirstSeenOrders,
    LatestOrders,
    ActiveOrders,
)
from tidytill.plans.incremental.totals import (
    IncrementalTotals,
    restatement,
    revenue_aggregation,
)
from tidytill.sources.job_folder import JobFolder
from tidytill.sources.orders import read_clean_orders
from tidytill.sources.tables import load_vocabulary, read_table, write_table


def run_monthly_loads(
    spark: SparkSession, raw_table: str, table_dir: str, lookups_dir: str | None = None
) -> DataFrame:
    """Clean and append each month of a raw order table that has not been loaded yet."""
    loads = MonthlyLoads(spark, table_dir)
    raw = read_table(spark, raw_table, schema.RAW_ORDERS)
    loads.catch_up(raw, load_vocabulary(spark, lookups_dir))
    return loads.read()


def run_merge(
    spark: SparkSession, history_path: str, feed_path: str, table_dir: str
) -> DataFrame:
    """Upsert a change feed into a table initialised from the order history."""
    orders = LatestOrders(spark, table_dir)
    feed = read_table(spark, feed_path, schema.ORDER_UPDATES)
    orders.start_from(read_clean_orders(spark, history_path))
    orders.merge(feed)
    return orders.read()


def run_publish(spark: SparkSession, table_dir: str, output_dir: str) -> DataFrame:
    """Write the current rows of a merged table to ``orders.parquet``, for any Parquet reader."""
    with JobFolder(spark, "publish", output_dir, [table_dir]).writing() as output:
        return write_table(
            LatestOrders(spark, table_dir).read(), output / "orders.parquet"
        )


def run_cancellations(
    spark: SparkSession, history_path: str, feed_path: str, table_dir: str
) -> DataFrame:
    """Apply a feed of upserts and cancellations to stored orders and their monthly totals."""
    feed = read_table(spark, feed_path, schema.ORDER_UPDATES)
    return apply_cancellations(read_clean_orders(spark, history_path), feed, table_dir)


def apply_cancellations(
    history: DataFrame, feed: DataFrame, table_dir: str
) -> DataFrame:
    """Update ``ActiveOrders`` and return the remaining orders joined to their monthly totals."""
    orders = ActiveOrders(history.sparkSession, table_dir)
    orders.start_from(history)
    orders.apply(feed)
    return lookup_join(
        orders.read(), orders.monthly_totals(), ["order_month"], "order_id"
    ).select(*schema.CLEAN_COLUMNS, "update_id", "month_orders", "month_revenue")


def run_append(
    spark: SparkSession, history_path: str, feed_path: str, table_dir: str
) -> DataFrame:
    """Append new orders from a change feed to a table initialised from the order history."""
    orders = FirstSeenOrders(spark, table_dir)
    feed = read_table(spark, feed_path, schema.ORDER_UPDATES)
    orders.start_from(read_clean_orders(spark, history_path))
    orders.append_unknown(feed)
    return orders.read()


def run_revenue_refresh(
    spark: SparkSession, history_path: str, feed_path: str, table_dir: str
) -> DataFrame:
    """Update stored monthly revenue from a change feed and compare it with the initial totals."""
    totals = IncrementalTotals(spark, table_dir, revenue_aggregation("order_month"))
    feed = read_table(spark, feed_path, schema.ORDER_UPDATES)
    totals.start_from(read_clean_orders(spark, history_path))
    totals.apply(feed)
    return restatement(totals.read(batch=0), totals.read())
