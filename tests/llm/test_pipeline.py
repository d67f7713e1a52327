"""Test the corpus pipeline per stage and end to end. The texts and the password are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_random_text,
    read_table_rows,
)
from tidytill.runtime.workspace import stage

BENCHMARK_ITEM = make_random_text(900, 30)


@pytest.fixture
def data_dir(tmp_path) -> str:
    labels = {"doc_id": list(range(20)), "quality": [1] * 20, "toxic": [0] * 20}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_stages_return_expected_rows_and_preserve_schema(spark, data_dir):
    clean = [(n, make_random_text(n, 200)) for n in range(30)] + [
        (30, make_random_text(30, 3000))
    ]
    secret_doc = (31, f"{make_random_text(31, 80)} password=made4the4test")
    low_quality = [
        (40 + n, make_random_text(40 + n, 60).replace(" ", " | ")) for n in range(5)
    ]
    low_quality += [(50 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS)]
    duplicates = [
        (60, clean[0][1]),
        (61, replace_random_words(clean[1][1], 1, 2)),
        clean[2],
        (None, make_random_text(62, 80)),
    ]
    contaminated_doc = (70, f"{make_random_text(70, 60)} {BENCHMARK_ITEM}")
    docs = documents(
        spark, [*clean, secret_doc, *low_quality, *duplicates, contaminated_doc]
    )
    docs = docs.withColumn("n_chars", F.length("text"))

    masked_doc = (31, f"{make_random_text(31, 80)} password=[SECRET]")
    extra_rows_by_stage = [
        [secret_doc, contaminated_doc, *duplicates],
        [secret_doc, contaminated_doc],
        [secret_doc],
        [masked_doc],
    ]
    for (stage_name, transform), extra_rows in zip(
        corpus_pipeline.STAGES, extra_rows_by_stage
    ):
        result_df = stage(transform(spark, docs, data_dir), stage_name)
        rows = result_df.collect()
        assert result_df.dtypes == docs.dtypes
        assert sorted((row[:2] for row in rows), key=str) == sorted(
            [*clean, *extra_rows], key=str
        )
        assert all(
            row[2:] == (*["extra"] * len(CONFLICTING_COLUMNS), len(row.text))
            for row in rows
        )
        docs = result_df
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert {row.doc_id for row in packed_df.collect()} == set(range(32))


def test_stages_after_quality_filter_keep_null_and_empty_texts(spark, data_dir):
    docs = documents(spark, [None, None, "", ""])
    for _, transform in corpus_pipeline.STAGES[1:]:
        assert transform(spark, docs, data_dir).count() == 4


def test_empty_input_returns_no_rows(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()


def test_pipeline_retains_most_documents(spark, small_tables):
    packed_doc_count = (
        corpus_pipeline.run(spark, small_tables).select("doc_id").distinct().count()
    )
    assert (
        0.6 < packed_doc_count / len(read_table_rows(small_tables, "documents")) < 0.9
    )
