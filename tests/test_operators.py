"""Test joins, ranking, deduplication and imputation on small synthetic tables."""

from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df
from tidytill.operators.dictionary import InlineDictionary, JoinedDictionary
from tidytill.operators.filters import filter_without_pushdown
from tidytill.operators.impute import (
    ConstantRule,
    GroupStatisticRule,
    LookupRule,
    Imputer,
    impute_missing,
    add_source_columns,
)
from tidytill.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    SideTable,
    lookup_join,
    salted_join,
)
from tidytill.operators.ranking import rank_rows, running_totals
from tidytill.operators.skew import HotKeys
from tidytill.runtime.parallelism import run_concurrently
from tidytill.sources.tables import order_history


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small test tables keep multiple partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and a third have a null key."""
    return spark.range(300_000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 5000 END AS k"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    lookup = spark.range(4000).selectExpr("int(id) AS k", "id * 2 AS fact")
    salted = salted_join(skewed, lookup, ["k"], "id", how)
    plain = skewed.join(lookup, "k", how)
    assert salted.count() == plain.count()
    assert salted.exceptAll(plain).isEmpty()


def test_salted_join_spreads_hot_keys_across_partitions(spark, skewed, many_partitions):
    joined = salted_join(skewed, spark.range(5000).toDF("k"), ["k"], spread_by="id")
    rows_per_task = [
        row[1] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(rows_per_task) < 300_000 / 4


def test_lookup_join_supports_aggregate_self_join_without_aqe(spark, small_tables):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    orders = order_history(session, small_tables)
    joined = lookup_join(
        orders, orders.groupBy("city").count(), ["city"], spread_by="order_id"
    )
    assert joined.count() == orders.count()


def test_hot_key_detection_flags_only_frequent_keys(spark, skewed):
    hot_keys = (
        skewed.filter(HotKeys.of(skewed, ["k"]).is_hot).select("k").distinct().collect()
    )
    assert {(0,), (None,)} <= set(hot_keys) and len(hot_keys) < 30
    assert not HotKeys.of(skewed, ["id"])


def test_few_rows_with_long_strings_exceed_broadcast_limit(spark):
    spark.conf.set(BROADCAST_LIMIT_SETTING, "10000")
    try:
        short_df, long_df = (
            spark.range(5).withColumn("t", F.lit("x" * n)) for n in (10, 5000)
        )
        assert SideTable.of(short_df, ["id"]).is_small
        assert not SideTable.of(long_df, ["id"]).is_small
    finally:
        spark.conf.unset(BROADCAST_LIMIT_SETTING)


def test_ranks_and_running_totals_span_partitions(spark, many_partitions):
    df = spark.range(3000).selectExpr("id", "if(id % 3 = 0, 50, id * 7919 % 101) AS x")
    ordered = sorted(df.collect(), key=lambda row: (-row.x, row.id))
    order_by = [F.desc("x"), "id"]

    ranked = sorted(rank_rows(df, *order_by).collect())
    assert ranked == [(rank, *row) for rank, row in enumerate(ordered, start=1)]

    totals = {
        r.id: r.total
        for r in running_totals(df, order_by, {"total": F.col("x")}).collect()
    }
    assert [totals[row.id] for row in ordered] == list(
        accumulate(row.x for row in ordered)
    )


def test_filter_without_pushdown_drops_false_and_null(spark):
    df = make_df(spark, [(1,), (2,), (None,)], "x int")
    assert filter_without_pushdown(df, F.col("x") > 1).collect() == [(2,)]


@pytest.mark.parametrize("joined", [False, True])
def test_spelling_lookup_matches_only_normalized_keys(spark, joined):
    entries = {"new delhi": "Delhi", " padded": "never"}
    lookup = make_df(spark, list(entries.items()) * 2, "spelling string, label string")
    dictionary = JoinedDictionary(lookup) if joined else InlineDictionary(entries)
    texts = ["New Delhi", " NEW\xa0 delhi", " padded", "newdelhi", None]
    df, label = dictionary.look_up_spelling(
        make_df(spark, [*zip(texts)], "t string"), F.col("t")
    )
    assert dict(df.select("t", label).collect()) == dict.fromkeys(
        texts
    ) | dict.fromkeys(texts[:2], "Delhi")


def test_imputation_rules_apply_in_order_and_record_source(spark, either_scale):
    rows = [
        (1, "a", "x"),
        (2, "a", None),
        (3, "b", None),
        (4, None, "y"),
        (5, None, None),
    ]
    df = add_source_columns(make_df(spark, rows, "id int, k string, v string"), ["v"])
    rules = [
        GroupStatisticRule("k", modes=["v"]),
        LookupRule("v", "k", InlineDictionary({"a": "unused", "b": "listed"})),
        ConstantRule("v", "fixed"),
    ]
    assert [row[2:] for row in sorted(impute_missing(df, rules, "id").collect())] == [
        ("x", "given"),
        ("x", "group_mode"),
        ("listed", "lookup"),
        ("y", "given"),
        ("fixed", "constant"),
    ]


def test_imputer_applies_per_group_statistics_to_new_data(spark):
    ddl = "id int, part string, x double"
    reference_df = make_df(spark, [(1, "a", 1.0), (2, "a", 2.0), (3, "b", 9.0)], ddl)
    target_df = make_df(
        spark, [(1, "a", None), (2, "b", None), (3, "c", None), (4, "a", 50.0)], ddl
    )
    imputed_df = Imputer(
        reference_df, [GroupStatisticRule(medians=["x"])], within=["part"]
    ).fill(target_df, "id")
    assert [row.x for row in sorted(imputed_df.collect())] == [1.5, 9.0, None, 50.0]


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
