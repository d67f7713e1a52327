"""Test quality rules against a Python reference and likelihood ratios against held-out labels."""

import math
import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_table_rows,
)
from tidytill.llm import queries, tables
from tidytill.llm.quality import apply_quality_rules, fit_log_ratios, score_quality

WORD_PATTERN = re.compile(r"[^ \t-\r]+")


def counted(text: str | None) -> tuple:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_word_count = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 50 or 2 * repeated_word_count > len(words),
    )


def test_rules_match_reference_on_edge_case_long_and_duplicate_rows(spark):
    half_repeated = (
        f"{make_random_text(1, 15)} {make_random_text(2, 30)} {make_random_text(1, 15)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a\n \na\n \na\r\n\n\na",
        "x x x x",
        "<#>|",
        make_random_text(3, 49),
        make_random_text(3, 50),
    ]
    texts += [half_repeated, half_repeated, make_random_text(4, 150_000) + "\nend\nend"]
    actual = apply_quality_rules(
        documents(spark, [*texts, (None, "no id")]), keep=["text"]
    ).collect()
    assert Counter(actual) == Counter(
        (text, *counted(text)) for text in [*texts, "no id"]
    )
    assert counted(half_repeated)[-2:] == (30, False)


def test_query_metrics_match_reference_for_every_document(spark, medium_tables):
    actual = {
        row.doc_id: row
        for row in queries.document_quality(spark, medium_tables).collect()
    }
    expected = {
        row["doc_id"]: counted(row["text"])
        for row in read_table_rows(medium_tables, "documents")
    }
    assert {doc_id: row[1:7] for doc_id, row in actual.items()} == expected
    assert not any(row.kept and row.base_failed for row in actual.values())


def test_log_ratio_is_mean_over_unigrams_and_bigrams(spark):
    raw_df = documents(spark, ["a b", "a c c", None])
    log_ratios = fit_log_ratios(raw_df.filter("doc_id = 0"), raw_df, smoothing=1)

    def log_ratio(target_count: int, raw_count: int) -> float:
        return math.log((target_count + 1) / (raw_count * 3 / 8 + 1))

    scored_rows = (
        score_quality(raw_df, log_ratios, keep=raw_df.columns)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.log_ratio for row in scored_rows] == pytest.approx(
        [
            (log_ratio(1, 2) + 2 * log_ratio(1, 1)) / 3,
            (log_ratio(1, 2) + 2 * log_ratio(0, 2) + 2 * log_ratio(0, 1)) / 5,
            0,
        ]
    )
    assert [(row.kept, row["with.dot"]) for row in scored_rows] == [
        (False, "extra")
    ] * 3


def test_scoring_separates_held_out_documents_by_quality(spark, large_tables):
    docs = tables.documents(spark, large_tables)
    log_ratios = fit_log_ratios(
        tables.filter_trusted_docs(docs, large_tables).filter("doc_id % 2 = 0"), docs
    )
    scored_df = score_quality(docs.filter("doc_id % 2 = 1"), log_ratios).filter(
        "NOT base_failed"
    )
    labelled_df = scored_df.join(tables.labels(spark, large_tables), "doc_id")
    retention_by_label = dict(
        labelled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_by_label[1] > 0.99 and retention_by_label[0] < 0.02


def test_empty_input_returns_no_rows_and_empty_target_scores_zero(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, [make_random_text(1, 60)])
    assert score_quality(empty_df, fit_log_ratios(empty_df, empty_df)).isEmpty()
    assert score_quality(docs, fit_log_ratios(empty_df, docs)).first()[-2:] == (0, True)
