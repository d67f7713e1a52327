"""Helpers to compare Spark results with DuckDB, read job output and inject job failures."""

import csv
import json
import math
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import count
from pathlib import Path
from unittest.mock import patch
from urllib.parse import unquote, urlparse

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tidytill.sources.batch_table import AppendOnlyTable

TABLES = (
    "raw_orders",
    "order_history",
    "order_updates",
    "export_lines",
    "label_aliases",
    "city_states",
)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stop_at_write(number: int, finished: bool = False) -> Iterator[None]:
    """Fail a job at its nth table write: after the commit if ``finished``, otherwise just before."""
    original_replace = AppendOnlyTable.replace
    write_counter = count(1)

    def replace_with_failure(table: AppendOnlyTable, df: DataFrame, batch: int) -> None:
        original_replace(table, df, batch)
        if next(write_counter) == number:
            if not finished:
                file_path = urlparse(table.read_batches([batch]).inputFiles()[0]).path
                Path(unquote(file_path)).with_name("_SUCCESS").unlink()
            raise Stopped

    with patch.object(AppendOnlyTable, "replace", replace_with_failure):
        yield


@dataclass
class ScanMetrics:
    """The plan node name, input location and per-task row counts of a file scan."""

    name: str
    location: str
    rows_per_task: list[int] = field(default_factory=list)


@contextmanager
def recorded_events(spark: SparkSession, folder: Path) -> Iterator[list[dict]]:
    """Capture Spark events. The yielded list is populated from the event log on exit."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(tempfile.mkdtemp(dir=folder))
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    context.addSparkListener(listener)
    events = []
    try:
        yield events
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()

    events += [
        json.loads(line) for line in (log_dir / "events").read_bytes().splitlines()
    ]


def get_task_metrics(events: list[dict]) -> list[dict]:
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def get_shuffle_write_bytes(events: list[dict]) -> int:
    write_metrics = (task["Shuffle Write Metrics"] for task in get_task_metrics(events))
    return sum(metrics["Shuffle Bytes Written"] for metrics in write_metrics)


@contextmanager
def recorded_scans(spark: SparkSession, folder: Path) -> Iterator[list[ScanMetrics]]:
    """Capture executed file scans. The yielded list is populated from the event log on exit."""
    executed_scans, planned_scans = [], {}
    with recorded_events(spark, folder) as events:
        yield executed_scans

    nodes = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
    for node in nodes:
        nodes += node["children"]
        for metric in node["metrics"]:
            if (
                "Location" in node["metadata"]
                and metric["name"] == "number of output rows"
            ):
                scan = ScanMetrics(node["nodeName"], node["metadata"]["Location"])
                planned_scans[metric["accumulatorId"]] = scan
    for event in (
        event for event in events if event["Event"] == "SparkListenerTaskEnd"
    ):
        for update in event["Task Info"]["Accumulables"]:
            if update["ID"] in planned_scans:
                planned_scans[update["ID"]].rows_per_task.append(int(update["Update"]))
    executed_scans += [scan for scan in planned_scans.values() if scan.rows_per_task]


def run_sql(sql: str, data_dir: str) -> list[dict]:
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def collect_rows(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def table(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples sorted by their string form, rounding doubles to four decimals."""
    rows = (
        tuple(round(v, 4) if isinstance(v, float) else v for v in row)
        for row in df.collect()
    )
    return sorted(rows, key=str)


def read_csv_folder(folder: Path) -> list[dict]:
    """Read the records from a directory's CSV files in filename order, without Spark."""
    records = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            records += csv.DictReader(file)
    return records


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(collect_rows(df), run_sql(sql, data_dir))


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a float tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for row, expected_row in zip(
        sorted(actual, key=_row_sort_key),
        sorted(expected, key=_row_sort_key),
        strict=True,
    ):
        assert list(row) == list(
            expected_row
        ), f"columns {list(row)}, expected {list(expected_row)}"
        mismatches = {
            key: (row[key], expected_row[key])
            for key in row
            if not _values_match(row[key], expected_row[key])
        }
        assert not mismatches, f"got and expected {mismatches} in {row}"


def _row_sort_key(row: dict) -> str:
    return repr([value for value in row.values() if not isinstance(value, float)])


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-12)
    return type(actual) is type(expected) and actual == expected
