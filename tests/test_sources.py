"""Tests for reading and writing files. All data is synthetic, some of it deliberately malformed."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tests.builders import make_clean_order, make_df, make_raw_order
from tests.support import read_csv_folder
from tidytill import schema
from tidytill.functions.text import MISSING_TOKENS
from tidytill.runtime.filesystem import IncompleteInputError, InputError, Location
from tidytill.runtime.workspace import (
    releasing_stages,
    scratch_path,
    get_checkpoint_dir,
    stage,
)
from tidytill.sources import csv_files
from tidytill.sources.batch_table import AppendOnlyTable, UpsertTable

PAIRS_SCHEMA = StructType().add("n", "long").add("t", "string")


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def write_raw_csv(path: Path, rows: list[dict], columns=schema.ORDER_FIELDS) -> None:
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = random.Random(1)
    alphabet = ",\"\\\r\n\t #'a\x00\x85 \ufeff\U0001f600"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(5000)]
    texts += ["x" * 100_000, None, *MISSING_TOKENS]
    rows = [(text, index, text) for index, text in enumerate(texts)]
    csv_schema = StructType.fromDDL("first string, n long, last string")

    csv_files.write_sorted_csv(
        make_df(spark, rows, csv_schema), str(tmp_path / "csv"), "n"
    )
    actual = (
        csv_files.read_typed_csv(spark, str(tmp_path / "csv"), csv_schema)
        .orderBy("n")
        .collect()
    )
    expected = [None if text in MISSING_TOKENS else text for text in texts]
    assert [row.first for row in actual] == expected
    assert [row.last for row in actual] == expected


def test_sorted_csv_parts_are_globally_ordered_by_filename(spark, tmp_path):
    df = spark.range(300_000).selectExpr(
        "id * 7919 % 300000 AS n", "md5(string(id)) AS t"
    )
    csv_files.write_sorted_csv(df, str(tmp_path / "csv"), "n")
    assert len(list((tmp_path / "csv").glob("*.csv"))) > 1
    assert [int(row["n"]) for row in read_csv_folder(tmp_path / "csv")] == list(
        range(300_000)
    )

    reloaded_df = csv_files.read_typed_csv(
        spark, str(tmp_path / "csv"), PAIRS_SCHEMA, position="place"
    )
    assert reloaded_df.filter("place != n + 1").isEmpty()


def test_read_typed_csv_matches_columns_by_name_and_validates_input(spark, tmp_path):
    path = tmp_path / "other_tool.csv"
    path.write_bytes(b"t,extra,n\r\nx,y,1\r\n")
    assert csv_files.read_typed_csv(spark, str(path), PAIRS_SCHEMA).collect() == [
        (1, "x")
    ]

    path.write_text("t,n\nx,one\n")
    with pytest.raises(Exception, match="other_tool.csv, line 2: n is no bigint"):
        csv_files.read_typed_csv(spark, str(path), PAIRS_SCHEMA).collect()
    path.write_text("t\nx\n")
    with pytest.raises(InputError, match="lacks the columns n"):
        csv_files.read_typed_csv(spark, str(path), PAIRS_SCHEMA)
    with pytest.raises(IncompleteInputError):
        csv_files.read_typed_csv(spark, str(tmp_path), PAIRS_SCHEMA)
    with pytest.raises(FileNotFoundError):
        csv_files.read_typed_csv(spark, str(tmp_path / "absent"), PAIRS_SCHEMA)


def write_numbered_records(
    path: Path, text_by_line: dict[int, str], end_line: int = 2000
) -> str:
    """Write a CSV where `n` is the line number and `text_by_line` overrides the default `t`."""
    path.write_text(
        "\n".join(
            ["n,t", *(f"{n},{text_by_line.get(n, 'pot')}" for n in range(2, end_line))]
        )
    )
    return str(path)


def test_batch_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendOnlyTable(spark, str(tmp_path / "table"), PAIRS_SCHEMA)
    assert table.read().isEmpty()
    table.append(make_df(spark, [(1, "a")], PAIRS_SCHEMA), batch=0)
    table.append(make_df(spark, [(1, "again")], PAIRS_SCHEMA), batch=0)
    with pytest.raises(PySparkException):
        table.append(
            spark.range(99).selectExpr("id AS n", "string(1 DIV (id - 98)) AS t")
        )
    assert table.batches() == [0]

    table.append(make_df(spark, [(2, "b")], PAIRS_SCHEMA))
    assert sorted(table.read().collect()) == [(1, "a"), (2, "b")]


def test_success_markers_are_written_even_when_disabled_in_session(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    df = make_df(session, [(1, "a")], PAIRS_SCHEMA)
    table = AppendOnlyTable(session, str(tmp_path / "t"), PAIRS_SCHEMA)
    table.append(df)
    csv_files.write_sorted_csv(table.read(), str(tmp_path / "csv"), "n")
    assert csv_files.read_typed_csv(
        session, str(tmp_path / "csv"), PAIRS_SCHEMA
    ).collect() == [(1, "a")]


def test_upsert_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path / "table"), PAIRS_SCHEMA, key="n", max_folders=2
    )
    expected = {}
    for batch_id, keys in enumerate(
        [[1, 2, None], [2, 3], [None], [], [1, 4], [3, None]]
    ):
        updates = dict.fromkeys(keys, f"batch {batch_id}")
        table.append(make_df(spark, list(updates.items()), PAIRS_SCHEMA))
        expected |= updates
        assert sorted(table.read().collect(), key=str) == sorted(
            expected.items(), key=str
        )
    assert not any("batch=1" in path for path in table.read().inputFiles())


def test_small_upserts_avoid_full_rewrite_and_storage_stays_bounded(spark, tmp_path):
    def make_batch(row_count: int, batch_id: int):
        return spark.range(row_count, numPartitions=1).selectExpr(
            "id AS n", f"md5(id || {batch_id}) AS t"
        )

    def get_stored_bytes() -> int:
        return sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))

    UpsertTable(spark, str(tmp_path), PAIRS_SCHEMA, key="n").append(
        make_batch(20_000, 0)
    )
    table = UpsertTable(spark, str(tmp_path), PAIRS_SCHEMA, "n", max_folders=3)
    live_bytes = get_stored_bytes()
    for batch_id in range(1, 8):
        table.append(make_batch(10, batch_id))
    assert any("batch=0" in path for path in table.read().inputFiles())
    assert get_stored_bytes() < 1.1 * live_bytes

    for batch_id in range(8, 20):
        table.append(make_batch(20_000, batch_id))
        assert get_stored_bytes() < 7.5 * live_bytes
    reopened = UpsertTable(spark, str(tmp_path), PAIRS_SCHEMA, key="n")
    assert sorted(reopened.read().collect()) == make_batch(20_000, 19).collect()
    assert reopened.replaced_folders()[0].endswith(
        "batch=0"
    ), "an earlier run's files are kept"
    with pytest.raises(PySparkException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


def test_staged_tables_are_written_to_checkpoint_dir(spark):
    staged_df = stage(spark.range(3), "numbers")
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )
    assert scratch_path(spark, "x") != scratch_path(spark, "x")


def test_releasing_stages_deletes_only_tables_staged_in_its_scope(spark):
    before_df = stage(spark.range(3), "before")
    with releasing_stages():
        inside_df = stage(before_df, "inside")
    after_df = stage(before_df, "after")
    files = (
        Location(spark, df.inputFiles()[0]) for df in (before_df, inside_df, after_df)
    )
    assert [file.exists() for file in files] == [True, False, True]


def test_checkpoint_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
