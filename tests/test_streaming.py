"""Check that streaming results are independent of arrival order, batch boundaries and restarts."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_edge_case_tables,
    make_clean_order,
    make_df,
    make_order_version,
    make_raw_order,
    write_rows,
)
from tests.support import assert_matches_sql, stop_at_write
from tidytill import schema
from tidytill.cli import main
from tidytill.sources import tables
from tidytill.sql_definitions import get_sql_definition
from tidytill.streaming import queries
from tidytill.streaming.job import STREAM_JOBS
from tidytill.streaming.order_updates import (
    ReturnRateStream,
    RevenueStream,
    OutlierAlertStream,
)
from tidytill.streaming.raw_orders import DeduplicationStream

QUERIES = {
    "standardize": queries.stream_standardize_orders,
    "first-copies": queries.stream_dedup_orders,
    "daily-quality": queries.stream_quality_monitor,
    "fill": queries.stream_fill_from_history,
    "profiles": queries.stream_customer_profiles,
    "revenue": queries.stream_monthly_revenue,
    "return-rates": queries.stream_return_rates,
    "alerts": queries.stream_outlier_alerts,
}


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_matches_sql_when_files_arrive_between_restarts(
    spark, tmp_path, awkward_tables, name
):
    job_class, required_inputs = STREAM_JOBS[name]
    table_name = (
        "raw_orders"
        if job_class.source_schema == schema.RAW_ORDERS
        else "order_updates"
    )
    rows = make_edge_case_tables()[table_name]
    readers = {"spellings": tables.spellings, "history": tables.order_history}

    def add_file_and_create_job(file_index: int):
        write_rows(
            tmp_path / f"in/{file_index}.parquet", table_name, rows[file_index::3]
        )
        inputs = {
            input_name: readers[input_name](spark, awkward_tables)
            for input_name in required_inputs
        }
        return job_class(spark, str(tmp_path / "in"), str(tmp_path / "out"), **inputs)

    for file_index, write_completed in enumerate([True, False]):
        job = add_file_and_create_job(file_index)
        with stop_at_write(1, write_completed), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            job.catch_up()
    result = add_file_and_create_job(2).catch_up(max_files=1)
    assert_matches_sql(result, get_sql_definition(QUERIES[name]), awkward_tables)


def test_correction_retracts_revenue_and_stale_version_is_ignored(spark, tmp_path):
    source = str(tmp_path / "in")
    output = str(tmp_path / "out")

    def apply_update(update: dict) -> list:
        write_rows(
            tmp_path / f"in/{update['update_id']}.parquet", "order_updates", [update]
        )
        main(["stream", "revenue", source, output])
        return RevenueStream(spark, source, output).result().collect()

    assert apply_update(make_order_version(1, 1, 7)) == [
        ("2023-03", "Home & Kitchen", 1, 1000.0)
    ]
    corrected = [("2023-03", "Beauty", 1, 250.0)]
    assert (
        apply_update(
            make_order_version(2, 9, 7, product_category="Beauty", unit_price=250.0)
        )
        == corrected
    )
    assert apply_update(make_order_version(3, 5, 7)) == corrected
    assert apply_update(make_order_version(4, 9, 7, product_category=None)) == []


def test_current_return_rates_are_readable_as_plain_parquet(spark, tmp_path):
    for index, returned in enumerate([1, 0]):
        update = make_order_version(index, 1, index, returned=returned)
        write_rows(tmp_path / f"in/{index}.parquet", "order_updates", [update])
    ReturnRateStream(spark, str(tmp_path / "in"), str(tmp_path / "out")).catch_up(
        max_files=1
    )
    totals_df = spark.read.parquet(str(tmp_path / "out/totals.parquet"))
    assert [row[1:] for row in totals_df.collect()] == [("App", 2, 1, 50.0)] * 7


def test_quarantine_stores_raw_record_and_rejection_reason(spark, tmp_path):
    rows = [
        make_raw_order(1),
        make_raw_order(2, order_date="31/02/2024"),
        make_raw_order(3, customer_id="NA"),
    ]
    write_rows(tmp_path / "in/a.parquet", "raw_orders", rows)
    main(["stream", "standardize", str(tmp_path / "in"), str(tmp_path / "out")])
    quarantined_rows = (
        spark.read.parquet(str(tmp_path / "out/quarantine")).orderBy("seq").collect()
    )
    assert [(row.reason, row.raw.asDict()) for row in quarantined_rows] == [
        ("bad_order_date", rows[1]),
        ("missing_customer_id", rows[2]),
    ]


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    write_rows(
        tmp_path / "in/recent.parquet", "raw_orders", [make_raw_order(2, order_id="O")]
    )
    job = DeduplicationStream(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    job.catch_up()

    late_file = write_rows(
        tmp_path / "in/late.parquet", "raw_orders", [make_raw_order(1, order_id="O")]
    )
    one_year_ago = time.time() - 365 * 86400
    os.utime(late_file, (one_year_ago, one_year_ago))
    assert job.catch_up().select("seq", "copies").collect() == [(1, 2)]


def test_outlier_fence_persists_across_restarts_when_history_changes(spark, tmp_path):
    for index, historical_price in enumerate([100.0, 5000.0]):
        history = make_df(
            spark,
            [make_clean_order(1, unit_price=historical_price)],
            schema.CLEAN_ORDERS,
        )
        update = make_order_version(index, 1, 7)
        write_rows(tmp_path / f"in/{index}.parquet", "order_updates", [update])
        job = OutlierAlertStream(
            spark, str(tmp_path / "in"), str(tmp_path / "out"), history
        )
        assert [row.upper_fence for row in job.catch_up().collect()] == [100.0] * (
            index + 1
        )


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, tmp_path, small_tables
):
    original_conf = spark.conf.getAll
    source = tables.table_path(small_tables, "raw_orders")
    query = DeduplicationStream(spark, source, str(tmp_path)).start()
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress["stateOperators"][0]["customMetrics"]
    assert spark.conf.getAll == original_conf
