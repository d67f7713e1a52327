"""Master data queries over the raw orders in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidytill.plans.master_data import matching, records
from tidytill.sources.tables import raw_orders, read_raw_orders_for_parsing, spellings


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per customer, with the values used to impute missing fields."""
    return records.build_customer_master(
        raw_orders(spark, data_dir), spellings(spark, data_dir)
    )


def product_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one record per product with its modal category, support counts and price statistics."""
    return records.build_product_master(
        raw_orders(spark, data_dir), spellings(spark, data_dir)
    )


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share an order id, or both a name and signup day."""
    return matching.group_linked_accounts(read_raw_orders_for_parsing(spark, data_dir))


def group_product_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group misspelt product names under a canonical spelling."""
    return matching.spelling_groups(raw_orders(spark, data_dir))
