"""Test the array helpers against plain Python equivalents."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tidytill.llm.arrays import find_duplicate_indices, union_components
from tidytill.llm.tasks import compute_histogram, map_groups, deduplicate_by_key
from tidytill.llm.texts import Texts, WordCache

TEXTS = st.lists(st.none() | st.text("ab \n\0é", max_size=40), max_size=6)


@given(TEXTS)
@settings(deadline=None)
def test_ngram_hashes_match_iff_ngrams_are_equal(values):
    words = Texts.of(pa.array(["skipped", *values], pa.string())[1:]).words()
    tokenized = [(value or "").encode().split() for value in values]
    assert words.counts.tolist() == [len(tokens) for tokens in tokenized]
    for n in (1, 2):
        ngrams = [
            tuple(tokens[i : i + n])
            for tokens in tokenized
            for i in range(len(tokens) - n + 1)
        ]
        hashes = words.ngrams(n)[0].tolist()
        assert (
            len(set(zip(ngrams, hashes, strict=True)))
            == len(set(ngrams))
            == len(set(hashes))
        )


@given(st.lists(st.integers(0, 9) | st.integers(2**64 - 3, 2**64 - 1)))
@settings(deadline=None)
def test_find_duplicate_indices_compares_all_64_bits(values):
    first_indices, duplicate_indices = find_duplicate_indices(
        np.array(values, np.uint64)
    )
    assert sorted(first_indices) == [
        values.index(v) for v, count in Counter(values).items() if count > 1
    ]
    assert sorted(duplicate_indices) == [
        i for i, value in enumerate(values) if value in values[:i]
    ]


def test_union_components_labels_shuffled_chain_with_min_index():
    chain = np.random.default_rng(1).permutation(np.arange(1, 500))
    assert union_components(np.arange(501), chain[1:], chain[:-1]).tolist() == [
        0,
        *[1] * 499,
        500,
    ]


def test_word_cache_reuses_results_and_stays_correct_when_full():
    computed_words = []

    def compute_lengths(words):
        computed_words.extend(words)
        return pa.array(map(len, words), pa.int64())

    cache = WordCache(compute_lengths, max_bytes=30)
    for words in ([b"a", b"ccc", b"a"], [], [b"ccc", b"bb", b"a"], [b"bb"]):
        assert cache(pa.array(words, pa.binary())).to_pylist() == [
            len(word) for word in words
        ]
    assert Counter(computed_words) == {"": 1, "a": 1, "ccc": 1, "bb": 2}


def test_histogram_aggregates_across_partitions(spark):
    counts = compute_histogram(
        documents(spark, EDGE_CASE_TEXTS * 3).repartition(4), lambda t: t.data, 256
    )
    expected = Counter("".join(filter(None, EDGE_CASE_TEXTS * 3)).encode())
    assert counts.tolist() == [expected[byte] for byte in range(256)]


def test_map_groups_does_not_split_groups_across_batches(spark):
    def compute_group_sizes(batch, offsets):
        yield batch["key"].take(offsets[:-1]), np.diff(offsets)

    df = spark.range(120_000).selectExpr("floor(sqrt(id) / 20) AS key")
    result_df = map_groups(df, ["key"], compute_group_sizes, "key long, count long")
    assert sorted(result_df.collect()) == sorted(df.groupBy("key").count().collect())


def test_deduplicate_by_key_keeps_max_text_per_id(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    assert sorted(deduplicate_by_key(docs_df).select("doc_id", "text").collect()) == [
        (1, "b"),
        (2, None),
    ]
