"""Test that full, replayed, batched and resumed loads produce the same stored tables."""

import pytest
from pyspark.sql import functions as F

from tests.builders import make_clean_order, make_df, make_order_version, make_raw_order
from tests.support import Stopped, assert_matches_sql, stop_at_write
from tidytill import schema
from tidytill.plans.incremental import queries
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
from tidytill.rules import DEFAULT_VOCABULARY
from tidytill.sources import tables
from tidytill.sql_definitions import get_sql_definition


@pytest.fixture
def history(spark, awkward_tables):
    return tables.order_history(spark, awkward_tables)


@pytest.fixture
def feed(spark, awkward_tables):
    return tables.order_updates(spark, awkward_tables)


@pytest.fixture
def pieces(feed):
    """Split the feed by hash into out-of-order batches, with one batch delivered twice."""
    return [
        feed.filter(F.pmod(F.hash("update_id"), 3) == bucket) for bucket in (2, 0, 1, 2)
    ]


def test_merge_handles_out_of_order_and_duplicate_batches(
    spark, tmp_path, awkward_tables, history, pieces
):
    for batch_df in pieces:
        orders = LatestOrders(spark, str(tmp_path))
        orders.start_from(history)
        orders.merge(batch_df)
    merged = orders.read().select(*schema.CLEAN_COLUMNS, "update_id", "action")
    assert_matches_sql(
        merged, get_sql_definition(queries.merge_order_updates), awkward_tables
    )


def test_append_recovers_from_failure_and_is_idempotent(
    spark, tmp_path, awkward_tables, history, feed
):
    orders = FirstSeenOrders(spark, str(tmp_path))
    orders.start_from(history)
    with stop_at_write(1), pytest.raises(Stopped):
        orders.append_unknown(feed)
    for _ in range(2):
        orders.append_unknown(feed)
    appended = (
        orders.read()
        .dropna(subset="update_id")
        .select(*schema.CLEAN_COLUMNS, "update_id")
    )
    assert_matches_sql(
        appended, get_sql_definition(queries.append_new_orders), awkward_tables
    )
    assert orders.read().count() == history.count() + appended.count()


def test_failure_between_totals_and_ledger_writes_does_not_double_count(
    spark, tmp_path, awkward_tables, history, feed, pieces
):
    totals = IncrementalTotals(spark, str(tmp_path), revenue_aggregation("order_month"))
    totals.start_from(history)
    initial_totals = sorted(totals.read().collect())
    with stop_at_write(2), pytest.raises(Stopped):
        totals.apply(feed)
    assert sorted(totals.read().collect()) == initial_totals

    for batch_df in pieces:
        totals.apply(batch_df)
    restated = restatement(totals.read(batch=0), totals.read())
    assert_matches_sql(
        restated, get_sql_definition(queries.refresh_monthly_revenue), awkward_tables
    )


def test_cancellation_persists_across_stale_updates_failures_and_replays(
    spark, tmp_path
):
    def make_cancellation(update_id: int, day: int, order_number: int) -> dict:
        return make_order_version(update_id, day, order_number) | dict.fromkeys(
            schema.CLEAN_COLUMNS[1:]
        )

    def apply_and_read(*updates: dict) -> tuple[list[str], list]:
        orders.apply(make_df(spark, list(updates), schema.ORDER_UPDATES))
        active_ids = sorted(row.order_id for row in orders.read().collect())
        return active_ids, orders.monthly_totals().collect()

    orders = ActiveOrders(spark, str(tmp_path))
    orders.start_from(
        make_df(spark, [make_clean_order(1), make_clean_order(2)], schema.CLEAN_ORDERS)
    )
    cancellations = [make_cancellation(10, 5, 1), make_cancellation(11, 5, 3)]
    with stop_at_write(2), pytest.raises(Stopped):
        apply_and_read(*cancellations)
    assert apply_and_read(*cancellations) == (["O2"], [("2023-03", 1, 1000.0)])
    stale = make_order_version(12, 4, 3)
    newer = make_order_version(13, 5, 1, unit_price=250.0)
    assert apply_and_read(stale, newer, *cancellations[:1]) == (
        ["O1", "O2"],
        [("2023-03", 2, 1250.0)],
    )


def test_monthly_loads_resume_from_first_incomplete_month(
    spark, tmp_path, awkward_tables
):
    raw_df = tables.raw_orders(spark, awkward_tables)
    loads = MonthlyLoads(spark, str(tmp_path))
    with stop_at_write(4), pytest.raises(Stopped):
        loads.catch_up(raw_df, DEFAULT_VOCABULARY, loads_per_batch=1)

    assert loads.catch_up(raw_df, DEFAULT_VOCABULARY) == [
        "2024-04",
        "2024-05",
        "2024-06",
    ]
    assert loads.catch_up(raw_df, DEFAULT_VOCABULARY) == []
    assert_matches_sql(
        loads.read(), get_sql_definition(queries.clean_monthly_loads), awkward_tables
    )


def test_month_with_new_rows_is_reloaded_without_changing_stored_orders(
    spark, tmp_path
):
    loads = MonthlyLoads(spark, str(tmp_path))
    rows = [make_raw_order(1, age=None), make_raw_order(2)]
    for received_rows in (rows[:1], rows):
        raw_df = make_df(spark, received_rows, schema.RAW_ORDERS)
        assert loads.catch_up(raw_df, DEFAULT_VOCABULARY) == ["2024-04"]
    assert sorted(loads.read().select("order_id", "age").collect()) == [
        ("O1", None),
        ("O2", 30),
    ]
