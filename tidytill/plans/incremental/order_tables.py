"""Tables of cleaned orders, initialised from the order history and updated from a change feed."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidytill import schema
from tidytill.functions.money import from_cents
from tidytill.plans.incremental.totals import IncrementalTotals, revenue_aggregation
from tidytill.plans.incremental.versions import (
    VERSION_COLUMNS,
    get_first_versions_of_new_orders,
    get_newer_versions,
    with_null_version,
)
from tidytill.sources.batch_table import AppendOnlyTable, UpsertTable

_MERGED_ORDERS_SCHEMA = StructType(
    [*schema.ORDER_UPDATES, StructField("action", StringType())]
)


class LatestOrders:
    """The latest version of each order. ``action`` is its change type relative to the history.

    Each row stores its version, so feeds can be replayed, split or merged out of order.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, _MERGED_ORDERS_SCHEMA, key="order_id")

    def start_from(self, history: DataFrame) -> None:
        """Load the order history, unless the table is already initialised."""
        if not self._table.batches():
            self._table.append(
                with_null_version(history).withColumn("action", F.lit("kept"))
            )

    def merge(self, feed: DataFrame) -> None:
        """Upsert new orders and newer versions of existing orders in a single write."""
        existing = self._table.read_with_replaced().select(
            "order_id", *VERSION_COLUMNS, "action"
        )
        changes = get_newer_versions(feed, existing)
        action = F.expr(
            "if(stored.action IN ('kept', 'updated'), 'updated', 'inserted')"
        )
        self._table.append(changes.withColumn("action", action))

    def read(self) -> DataFrame:
        return self._table.read()


class FirstSeenOrders:
    """An insert-only table holding the first version seen of each order."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = AppendOnlyTable(spark, path, schema.ORDER_UPDATES)

    def start_from(self, history: DataFrame) -> None:
        """Load the order history, unless the table is already initialised."""
        if not self._table.batches():
            self._table.append(with_null_version(history))

    def append_unknown(self, feed: DataFrame) -> None:
        """Append orders whose id is not yet in the table, in a single write."""
        self._table.append(get_first_versions_of_new_orders(feed, self.read()))

    def read(self) -> DataFrame:
        return self._table.read()


class ActiveOrders:
    """The latest version of each non-cancelled order, with monthly totals.

    In the change feed, a cancellation is a tombstone: a version with only an order id. It is stored
    like any other version, so a newer one restores the order but a late-arriving older one does
    not. Orders and totals are updated in the same commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        full_row_spec = replace(
            revenue_aggregation("order_month"), reads=schema.CLEAN_COLUMNS[1:]
        )
        self._stored = IncrementalTotals(spark, path, full_row_spec)

    def start_from(self, history: DataFrame) -> None:
        """Load the order history and its totals, unless the tables are already initialised."""
        self._stored.start_from(history)

    def apply(self, feed: DataFrame) -> None:
        """Apply upserts and cancellations idempotently, regardless of arrival order."""
        self._stored.apply(feed)

    def read(self) -> DataFrame:
        return self._stored.counted_versions().filter("order_month IS NOT NULL")

    def monthly_totals(self) -> DataFrame:
        """Return ``month_orders`` and ``month_revenue`` for each ``order_month``."""
        totals = self._stored.read().select(
            "order_month", "order_count", from_cents("cents")
        )
        return totals.toDF("order_month", "month_orders", "month_revenue")
