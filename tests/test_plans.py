"""Tests for the physical plan properties that the jobs rely on to scale."""

import pytest

from tests.builders import make_df, make_order_version
from tests.support import recorded_scans
from tidytill import schema
from tidytill.catalog import discover_queries
from tidytill.plans.analysis import breakdowns, outliers
from tidytill.plans.cleaning.orders import first_copies
from tidytill.plans.cleaning.parsing import parse_fields
from tidytill.plans.customers import value
from tidytill.plans.dashboard import charts
from tidytill.plans.incremental.totals import IncrementalTotals, revenue_aggregation
from tidytill.plans.incremental.versions import get_newer_versions, with_null_version
from tidytill.rules import DEFAULT_VOCABULARY
from tidytill.sources import tables


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        plan = capsys.readouterr().out
        assert not any(
            slow_op in plan
            for slow_op in ("CartesianProduct", "NestedLoop", "EvalPython")
        )
        return plan

    return explain


@pytest.fixture
def raw(spark, small_tables):
    return tables.raw_orders(spark, small_tables)


@pytest.fixture
def orders(spark, small_tables):
    return tables.order_history(spark, small_tables)


def test_partial_deduplication_runs_before_shuffle(plan_of, raw):
    after_shuffle, before_shuffle = plan_of(first_copies(raw)).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle


def test_parsing_avoids_shuffle_and_runs_one_regex_per_date_field(plan_of, raw):
    plan = plan_of(parse_fields(raw, schema.ORDER_FIELDS, DEFAULT_VOCABULARY.spellings))
    assert "Exchange" not in plan
    assert plan.count("(?is)") == len(schema.DATE_FIELDS)


def test_revenue_breakdown_prunes_unused_columns(plan_of, orders):
    assert "struct<city:string,net_amount:double>" in plan_of(
        breakdowns.revenue_by(orders, "city")
    )


def test_outlier_filter_is_pushed_down_to_scan(plan_of, orders):
    outliers_df = outliers.filter_above_fence(
        orders, outliers.order_value_fence(orders)
    )
    assert "GreaterThan(net_amount," in plan_of(outliers_df)


def test_cube_shuffles_only_aggregates_after_explode(plan_of, orders):
    after_explode, _ = plan_of(breakdowns.cube(orders)).split("Generate explode")
    exchanges = [line for line in after_explode.splitlines() if "Exchange" in line]
    assert exchanges and not any("customer_id" in exchange for exchange in exchanges)


def test_customer_ranking_and_scoring_avoid_single_partition(plan_of, orders):
    assert "SinglePartition" not in plan_of(value.concentration(orders))
    totals = value.customer_totals(value.purchases(orders))
    assert "Exchange" not in plan_of(value.rfm_scores(totals))


def test_scatter_sample_avoids_global_sort(plan_of, orders):
    assert "Exchange" not in plan_of(charts.scatter_points(orders))


@pytest.mark.parametrize(
    "query",
    [
        "approx_measure_quartiles",
        "approx_distinct_customers",
        "approx_frequent_values",
        "scatter_sample",
    ],
)
def test_sketches_and_samples_do_not_coalesce_input_partitions(
    spark, plan_of, small_tables, query
):
    assert "Coalesce" not in plan_of(discover_queries()[query](spark, small_tables))


def test_small_feed_filters_stored_table_with_broadcast_semi_join(
    spark, plan_of, medium_tables, orders
):
    updates_df = tables.order_updates(spark, medium_tables)
    plan = plan_of(get_newer_versions(updates_df, with_null_version(orders)))
    assert any(
        "BroadcastHashJoin" in line and "LeftSemi" in line for line in plan.splitlines()
    )


def test_small_batch_avoids_full_scan_of_large_ledger(spark, tmp_path):
    history = spark.range(400_000).selectExpr(
        "'O' || id AS order_id", "'2023-03' AS order_month", "1D AS net_amount"
    )
    totals = IncrementalTotals(
        spark, str(tmp_path / "totals"), revenue_aggregation("order_month")
    )
    totals.start_from(history)
    updates_df = make_df(
        spark,
        [make_order_version(n, 1, n) for n in (17, 399_000)],
        schema.ORDER_UPDATES,
    )
    with recorded_scans(spark, tmp_path) as scans:
        totals.apply(updates_df)
    assert totals.read().collect() == [("2023-03", 400_000, 100 * (399_998 + 2000))]
    assert sum(sum(scan.rows_per_task) for scan in scans) < 100_000
