"""Deduplication and version resolution for orders in a change feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.functions.money import from_cents, to_cents
from tidytill.operators.dedup import keep_first
from tidytill.operators.joins import fits_broadcast, estimate_size_in_bytes
from tidytill.runtime.workspace import checkpoint_with_aggregates
from tidytill.schema import CLEAN_COLUMNS

VERSION_COLUMNS = ("updated_at", "update_id")

# Maximum number of ids to push down as an IN filter. Larger sets use a min/max range filter.
_MAX_IN_LIST_IDS = 1000


def with_null_version(orders: DataFrame) -> DataFrame:
    """Add null version columns to orders from outside the feed. Null versions sort as oldest."""
    return orders.selectExpr(
        "*",
        "CAST(NULL AS timestamp_ntz) AS updated_at",
        "CAST(NULL AS bigint) AS update_id",
    )


def get_first_versions_of_new_orders(feed: DataFrame, target: DataFrame) -> DataFrame:
    """Return the earliest version of each order that is not yet in ``target``."""
    earliest, existing = _with_stored_rows(
        keep_first(feed, ["order_id"], VERSION_COLUMNS), target
    )
    return earliest.join(existing, "order_id", "anti")


def get_newer_versions(feed: DataFrame, target: DataFrame) -> DataFrame:
    """Return each order's latest version, if it is newer than all its versions in ``target``.

    The ``stored`` struct column holds the row being replaced, and is null for a new order.
    """
    newest_first = [F.desc(name) for name in VERSION_COLUMNS]
    latest, existing = _with_stored_rows(
        keep_first(feed, ["order_id"], newest_first), target
    )
    current = keep_first(existing, ["order_id"], newest_first).select(
        "order_id", F.struct(*target.columns).alias("stored")
    )
    is_newer = F.struct(*VERSION_COLUMNS) > F.struct(
        *(f"stored.{name}" for name in VERSION_COLUMNS)
    )
    return latest.join(current, "order_id", "left").filter(is_newer)


def summarize_column_changes(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Per column, count existing orders the feed would change and sum their net revenue change."""
    columns = [name for name in CLEAN_COLUMNS if name != "order_id"]
    return (
        get_newer_versions(feed, with_null_version(history))
        .filter("stored IS NOT NULL")
        .select(
            (to_cents("net_amount") - to_cents("stored.net_amount")).alias("cents"),
            *(
                F.expr(f"{name} IS DISTINCT FROM stored.{name} AS {name}")
                for name in columns
            ),
        )
        .unpivot("cents", columns, "column_name", "changed")
        .filter("changed")
        .groupBy("column_name")
        .agg(
            F.count("*").alias("order_count"),
            from_cents(F.sum("cents")).alias("revenue_change"),
        )
    )


def _with_stored_rows(
    versions: DataFrame, target: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the checkpointed ``versions`` and the ``target`` rows that may match their order ids.

    The id filter is pushed down to the file scan, so a table sorted by order id reads only the
    matching pages. The target is never shuffled as long as the ids are small enough to broadcast.
    """
    versions, id_stats = checkpoint_with_aggregates(
        versions,
        size=estimate_size_in_bytes(versions.select("order_id")),
        orders=F.count("*"),
        ends=F.array(F.min("order_id"), F.max("order_id")),
    )
    if id_stats.orders <= _MAX_IN_LIST_IDS:
        order_ids = [row.order_id for row in versions.select("order_id").collect()]
        return versions, target.filter(F.col("order_id").isin(order_ids))
    target = target.filter(F.col("order_id").between(*id_stats.ends))
    if fits_broadcast(versions.sparkSession, id_stats["size"]):
        target = target.join(
            F.broadcast(versions.select("order_id")), "order_id", "left_semi"
        )
    return versions, target
