"""Aggregates maintained incrementally from a change feed, retracting superseded versions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidytill import schema
from tidytill.functions.money import from_cents, to_cents
from tidytill.plans.incremental.versions import (
    VERSION_COLUMNS,
    get_newer_versions,
    with_null_version,
)
from tidytill.runtime.workspace import checkpoint
from tidytill.sources.batch_table import AppendOnlyTable, UpsertTable


@dataclass(frozen=True)
class AggregationSpec:
    """Definition of an incremental aggregation. ``order_count`` is always included.

    ``terms`` maps the ``reads`` columns of each order to one row per group it contributes to.
    Each row contains the ``groups`` key columns and the integer ``sums`` measure columns.
    """

    reads: Sequence[str]
    groups: Sequence[str]
    sums: Sequence[str]
    terms: Callable[[DataFrame], DataFrame]


def revenue_aggregation(*group_cols: str) -> AggregationSpec:
    """Build a spec for order count and revenue in ``cents`` per group, excluding null keys."""
    return AggregationSpec(
        reads=[*group_cols, "net_amount"],
        groups=group_cols,
        sums=["cents"],
        terms=lambda df: df.dropna(subset=group_cols).withColumn(
            "cents", to_cents("net_amount")
        ),
    )


class IncrementalTotals:
    """An incrementally maintained aggregate over the latest version of each order.

    A ledger table tracks which version of each order the totals include. Each batch writes its
    totals first and is committed only by the subsequent ledger write, so an interrupted batch is
    either complete or safe to retry. The ledger is sorted by order id, so a small batch reads only
    the parts that contain its orders.
    """

    def __init__(self, spark: SparkSession, path: str, spec: AggregationSpec):
        self._tally = spec
        self.feed_columns = ["order_id", *VERSION_COLUMNS, *spec.reads]
        ledger_schema = schema.select_schema_fields(
            schema.ORDER_UPDATES, *self.feed_columns
        )
        self._ledger = UpsertTable(
            spark, f"{path}/ledger", ledger_schema, key="order_id"
        )
        empty_totals = self._add_up(self._terms(self._ledger.read_batches([]), sign=1))
        self._totals = AppendOnlyTable(spark, f"{path}/_totals", empty_totals.schema)

    def start_from(self, history: DataFrame) -> None:
        """Aggregate the order history as batch 0, unless the totals are already initialised."""
        if not self._ledger.batches():
            self._commit(0, with_null_version(history), self._terms(history, sign=1))

    def apply(self, feed: DataFrame, batch: int | None = None) -> None:
        """Apply a change feed as ``batch`` (default: the next), unless it is already committed."""
        batch = self._ledger.next_batch() if batch is None else batch
        if batch < self._ledger.next_batch():
            return
        existing = self._ledger.read_with_replaced()
        changes = checkpoint(
            get_newer_versions(feed.select(*self.feed_columns), existing)
        )
        superseded = changes.filter("stored IS NOT NULL").select("stored.*")
        deltas = self._terms(changes, sign=1).unionByName(
            self._terms(superseded, sign=-1)
        )
        self._commit(batch, changes, deltas.unionByName(self.read()))

    def read(self, batch: int | None = None) -> DataFrame:
        """Return the totals as of ``batch``, defaulting to the latest committed batch."""
        batches = self._ledger.batches()[-1:] if batch is None else [batch]
        return self._totals.read_batches(batches).drop("batch")

    def counted_versions(self) -> DataFrame:
        """Return the latest version of each order, with the aggregation's input columns."""
        return self._ledger.read()

    def _terms(self, orders: DataFrame, sign: int) -> DataFrame:
        return self._tally.terms(orders).selectExpr(
            *self._tally.groups,
            f"{sign}L AS order_count",
            *(f"{sign} * {name} AS {name}" for name in self._tally.sums),
        )

    def _add_up(self, contributions: DataFrame) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name) for name in ("order_count", *self._tally.sums)
        )
        return (
            contributions.groupBy(*self._tally.groups)
            .agg(*sum_exprs)
            .filter("order_count > 0")
        )

    def _commit(
        self, batch: int, ledger_rows: DataFrame, contributions: DataFrame
    ) -> None:
        self._totals.replace(self._add_up(contributions), batch)
        ledger_rows = ledger_rows.select(*self.feed_columns).repartitionByRange(
            "order_id"
        )
        self._ledger.append(ledger_rows.sortWithinPartitions("order_id"), batch)


def restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two snapshots of the monthly totals and compute the change in revenue."""
    before = before.selectExpr(
        "order_month", "order_count AS orders_before", "cents AS before"
    )
    after = after.selectExpr(
        "order_month", "order_count AS orders_after", "cents AS after"
    )
    return (
        before.join(after, "order_month", "full")
        .fillna(0)
        .select(
            "order_month",
            "orders_before",
            "orders_after",
            from_cents("before").alias("revenue_before"),
            from_cents("after").alias("revenue_after"),
            from_cents(F.col("after") - F.col("before")).alias("revenue_change"),
        )
    )
