"""Test how many bytes jobs shuffle, read and store. All orders and notes are synthetic."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from tests.builders import make_clean_order, make_df, make_raw_order, write_rows
from tests.support import (
    recorded_events,
    get_shuffle_write_bytes,
    table,
    get_task_metrics,
)
from tidytill import schema
from tidytill.operators.dedup import RepeatedKeys, keep_first
from tidytill.operators.impute import add_source_columns
from tidytill.plans.cleaning.orders import clean
from tidytill.plans.cleaning.recleaning import restated_values
from tidytill.rules import DEFAULT_VOCABULARY
from tidytill.runtime.parallelism import repartition_across_cores
from tidytill.runtime.workspace import get_checkpoint_dir
from tidytill.streaming.raw_orders import StandardizationStream

ROWS, WIDTH = 2000, 2000


def make_incompressible_text(seed: int) -> str:
    """Return a random hex string of ``WIDTH`` characters that resists shuffle compression."""
    return random.Random(seed).randbytes(WIDTH // 2).hex()


def test_cleaning_shuffles_full_rows_only_for_duplicate_ids(spark, tmp_path):
    rows = [
        make_raw_order(
            n, order_id=f"O{n % (ROWS - 20)}", note=make_incompressible_text(n)
        )
        for n in range(ROWS)
    ]
    path = str(tmp_path / "raw.parquet")
    raw_df = make_df(spark, rows, f"{schema.RAW_ORDERS.toDDL()}, note string")
    raw_df.repartition(spark.sparkContext.defaultParallelism).write.parquet(path)
    with recorded_events(spark, tmp_path) as events:
        notes = dict(
            clean(spark.read.parquet(path)).select("order_id", "note").collect()
        )
    assert notes == {f"O{n}": make_incompressible_text(n) for n in range(ROWS - 20)}
    assert get_shuffle_write_bytes(events) < ROWS * WIDTH / 4


def test_false_positive_duplicate_keys_do_not_drop_rows(spark, either_scale):
    rows = [(n, f"k{n % 450}") for n in range(500)] + [
        (500, None),
        (501, None),
        (7, "k7"),
    ]
    df = make_df(spark, rows, "seq int, k string")
    df = df.repartition(spark.sparkContext.defaultParallelism, "seq")
    deduplicated_rows = table(RepeatedKeys.of(df, ["k"]).keep_first(df, ["seq"]))
    assert len(deduplicated_rows) == 451 and deduplicated_rows == table(
        keep_first(df, ["k"], ["seq"])
    )


def test_stream_does_not_reread_raw_text_of_accepted_records(spark, tmp_path):
    rows = [
        make_raw_order(n, customer_name=f"Test{' ' * WIDTH}Buyer") for n in range(ROWS)
    ]
    source_path = write_rows(tmp_path / "in/a.parquet", "raw_orders", rows)
    job = StandardizationStream(
        spark, source_path, str(tmp_path / "out"), DEFAULT_VOCABULARY.spellings
    )
    with recorded_events(spark, tmp_path) as events:
        output_df = job.catch_up()
    assert table(output_df.groupBy("accepted", "customer_name").count()) == [
        (True, "Test Buyer", ROWS)
    ]
    bytes_read = sum(
        task["Input Metrics"]["Bytes Read"] for task in get_task_metrics(events)
    )
    assert bytes_read < ROWS * WIDTH / 2
    assert not list(Path(urlparse(get_checkpoint_dir(spark)).path).glob("*/batches/*"))


def test_partition_count_scales_with_input_size(spark):
    small, large, larger = (
        repartition_across_cores(spark.range(1), "id", size).rdd.getNumPartitions()
        for size in (1, 1 << 32, 1 << 33)
    )
    assert small == spark.sparkContext.defaultParallelism and larger == 2 * large


def test_restated_values_avoids_shuffling_full_unchanged_rows(
    spark, tmp_path, cluster_scale
):
    def materialize_orders(name: str, rows: list[dict]):
        path = write_rows(tmp_path / f"{name}.parquet", "order_history", rows)
        return add_source_columns(spark.read.parquet(path), schema.LABEL_FIELDS)

    rows = [
        make_clean_order(
            n, customer_name=make_incompressible_text(n), product_category=None
        )
        for n in range(ROWS)
    ]
    restated_rows = [
        rows[0] | {"product_category": "Beauty"},
        rows[1] | {"age": 31},
        *rows[2:],
    ]
    old_df = materialize_orders("old", rows)
    new_df = materialize_orders("new", restated_rows)
    with recorded_events(spark, tmp_path) as events:
        assert table(restated_values(old_df, new_df)) == [
            ("O0", "product_category", None, "Beauty", None, None, True),
            ("O1", "age", None, None, 30.0, 31.0, False),
        ]
    assert get_shuffle_write_bytes(events) < ROWS * WIDTH / 4
