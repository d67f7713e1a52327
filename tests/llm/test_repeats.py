"""Test suffix arrays and substring deduplication against a brute-force reference."""

import hashlib
import os
import random
import re
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_random_text,
    read_table_rows,
)
from tidytill.llm import queries
from tidytill.llm.repeats import deduplicate_substrings
from tidytill.llm.suffixes import longest_previous_factors, build_suffix_array
from tidytill.llm.texts import Texts


def reference_remove_repeats(
    rows: list[tuple[int, str | None]], min_length: int
) -> list[tuple]:
    seen_windows, results = set(), []
    for doc_id, doc_rows in groupby(
        sorted(rows, key=lambda row: row[0]), lambda row: row[0]
    ):
        doc_windows = set()
        for _, text in doc_rows:
            data = (text or "").encode()
            mask = bytearray(len(data))
            for start in range(len(data) - min_length + 1):
                doc_windows.add(data[start : start + min_length])
                if data[start : start + min_length] in seen_windows:
                    mask[start : start + min_length] = b"x" * min_length
            retained = bytes(
                byte for byte, is_duplicate in zip(data, mask) if not is_duplicate
            )
            results.append(
                (
                    doc_id,
                    len(data),
                    [m.span() for m in re.finditer(b"x+", mask)],
                    retained,
                )
            )
        seen_windows |= doc_windows
    return sorted(results)


@given(st.text("ab\0", min_size=12, max_size=70), st.integers(1, 12))
@settings(deadline=None)
def test_longest_previous_factors_match_brute_force(text, depth):
    text += text[:20]
    prefixes = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    suffix_array, lcp = build_suffix_array(
        Texts.of(pa.array([text])), np.arange(len(prefixes)), depth
    )
    assert [prefixes[start] for start in suffix_array] == sorted(prefixes)
    assert longest_previous_factors(suffix_array, lcp).tolist() == [
        max(
            (len(os.path.commonprefix([prefixes[start], p])) for p in prefixes[:start]),
            default=0,
        )
        for start in suffix_array
    ]


@pytest.mark.parametrize(
    ("length", "hot_count"), [(50, 10**6), (50, 4), (5, 30), (130, 9)]
)
def test_removes_later_duplicates_regardless_of_partitioning(spark, length, hot_count):
    rng = random.Random(length)
    passage = make_random_text(1, 120)
    ascii_text = make_random_text(2, 90).replace("é", "e")
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a" * 300,
        "a" * 200,
        "ab" * 150,
        "ba" * 90,
        make_random_text(3, 30) * 3,
    ]
    texts += [
        f"{make_random_text(n + 9, n % 20)}{replace_random_words(passage, n, n % 4)[n:]}"
        for n in range(60)
    ]
    texts += [
        f"<{ascii_text[:length]}>",
        f"({ascii_text[:length]})",
        f"[{ascii_text[: length - 1]}]",
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    rows += [
        (-900, make_random_text(4, 40)),
        (-900, make_random_text(4, 40)),
        (1 << 62, make_random_text(4, 40)),
    ]
    docs = documents(spark, [*rows, (None, passage)])
    result_df = deduplicate_substrings(
        docs, length, shard_bytes=6000, hot_count=hot_count
    )
    assert sorted(result_df.collect()) == reference_remove_repeats(rows, length)


def test_handles_many_buckets_with_single_segment_messages(spark):
    passage = make_random_text(7, 60)
    rows = [
        (n, f"{make_random_text(n + 50, 10)} {replace_random_words(passage, n, n % 3)}")
        for n in range(80)
    ]
    result_df = deduplicate_substrings(documents(spark, rows), shard_bytes=300)
    assert sorted(result_df.collect()) == reference_remove_repeats(rows, 50)


def test_matches_respect_document_boundaries_and_reach_end_of_long_documents(spark):
    long_text = make_random_text(5, 60_000)
    short_text = make_random_text(6, 12)
    rows = [
        (1, short_text[:40]),
        (2, short_text[40:]),
        (3, short_text),
        (4, long_text),
        (5, long_text[-60:]),
        (6, long_text),
    ]
    assert sorted(
        deduplicate_substrings(documents(spark, rows)).collect()
    ) == reference_remove_repeats(rows, 50)


@pytest.mark.parametrize("texts", [[], [None, ""], ["short"]])
def test_removes_nothing_from_empty_or_short_input(spark, texts):
    result_df = deduplicate_substrings(documents(spark, texts))
    assert sorted(result_df.collect()) == reference_remove_repeats(
        list(enumerate(texts)), 50
    )


def test_query_hashes_deduplicated_text(spark, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_tables, "documents")
    ]
    assert sorted(queries.repeated_passages(spark, small_tables).collect()) == [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in reference_remove_repeats(rows, 50)
    ]
