"""Test the similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_random_text,
    run_corpus_sql,
)
from tests.support import assert_same_rows, collect_rows
from tidytill.llm import queries, tasks
from tidytill.llm.chosen_path import miss_probability
from tidytill.llm.shingles import ShingleSets
from tidytill.llm.similarity_join import similarity_join
from tidytill.llm.texts import Texts
from tidytill.sql_definitions import get_sql_definition


def brute_force_similarity_join(texts: list[str | None]) -> list[tuple[int, int, int]]:
    tokenized = [(text or "").lower().encode().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
        for w in tokenized
    ]
    cluster_ids, degrees = list(range(len(texts))), [0] * len(texts)
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 5 * len(a & b) >= 4 * (len(a) + len(b) - len(a & b)):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [min_id if root == max_id else root for root in cluster_ids]
    return list(zip(range(len(texts)), cluster_ids, degrees))


def test_clusters_chains_and_shared_passages_match_brute_force(spark):
    dense_base = make_random_text(1, 400)
    sparse_base = make_random_text(2, 150)
    passage = make_random_text(3, 60)
    chain = make_random_text(4, 260).split()
    texts = [
        dense_base,
        *(replace_random_words(dense_base, n, 1 + n % 6) for n in range(50)),
        *[dense_base] * 20,
    ]
    other_texts = [replace_random_words(sparse_base, n, 1 + n % 3) for n in range(50)]
    other_texts += [f"{passage} {make_random_text(100 + n, 60)}" for n in range(60)]
    other_texts += [" ".join(chain[start : start + 104]) for start in range(0, 150, 10)]
    texts += random.Random(1).sample(other_texts, len(other_texts))
    result_df = similarity_join(
        documents(spark, texts), bucket_size=30, block_shingles=16_000
    )
    assert sorted(result_df.collect()) == brute_force_similarity_join(texts)


def test_handles_skew_from_one_large_near_duplicate_cluster(spark):
    template = make_random_text(7, 300)
    near_duplicates = [
        replace_random_words(template, n, 1 + n % 2) for n in range(4000)
    ]
    other_texts = [
        (
            replace_random_words(template, n, 25)
            if n % 40 == 0
            else make_random_text(n, 30)
        )
        for n in range(10, 8010)
    ]
    actual = similarity_join(documents(spark, near_duplicates + other_texts)).collect()
    assert sorted(actual) == [
        (n, 0, 3999) if n < 4000 else (n, n, 0) for n in range(12_000)
    ]


def make_sliding_window_texts(seed: int, num_windows: int) -> list[str]:
    """Generate overlapping texts using a 104-word sliding window with a stride of four words."""
    words = make_random_text(seed, 100 + 4 * num_windows).split()
    return [" ".join(words[4 * n : 4 * n + 104]) for n in range(num_windows)]


def test_chain_connected_to_dense_cluster_matches_brute_force(spark):
    chain = make_sliding_window_texts(8, 90)
    texts = [
        *chain,
        *chain[40:50],
        *(replace_random_words(chain[0], n, 1 + n % 3) for n in range(150)),
    ]
    texts += [replace_random_words(chain[-1], n, 1) for n in range(35)]
    texts = random.Random(2).sample(texts, len(texts))
    result_df = similarity_join(
        documents(spark, texts), bucket_size=100, block_shingles=12_000
    )
    assert sorted(result_df.collect()) == brute_force_similarity_join(texts)


def test_long_chain_avoids_all_pairs_block_comparison(spark, monkeypatch):
    shuffled_row_counts = []

    def spy_map_groups(df, *args):
        shuffled_row_counts.append(df.count())
        return tasks.map_groups(df, *args)

    monkeypatch.setattr("tidytill.llm.similarity_join.map_groups", spy_map_groups)
    texts = make_sliding_window_texts(9, 1500)
    result_df = similarity_join(documents(spark, texts), block_shingles=8192)
    assert sorted(result_df.collect()) == brute_force_similarity_join(texts)
    # There are 188 blocks, but each text shares shingles with at most 48 others.
    assert 0 < sum(shuffled_row_counts) <= 49 * len(texts)


def test_handles_edge_cases_and_exact_threshold(spark, cluster_scale):
    words = make_random_text(5, 104).split()
    long_text = make_random_text(6, 120_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE ",
        "a b",
        "b a",
        long_text,
        replace_random_words(long_text, 1, 500),
    ]
    texts += [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    docs = documents(spark, [*texts, (3, "one"), (3, "a b"), (None, "one")])
    assert sorted(similarity_join(docs).collect()) == brute_force_similarity_join(texts)
    assert [degree for _, _, degree in brute_force_similarity_join(texts[-3:])] == [
        1,
        1,
        0,
    ]


def test_empty_input_returns_no_rows(spark):
    assert similarity_join(documents(spark, [])).isEmpty()


def test_query_matches_sql_definition(spark, medium_tables):
    expected = run_corpus_sql(
        get_sql_definition(queries.near_duplicate_classes), medium_tables
    )
    assert_same_rows(
        collect_rows(queries.near_duplicate_classes(spark, medium_tables)), expected
    )


@pytest.mark.parametrize("shingles", [10, 100, 2000])
def test_sketch_agreement_estimates_jaccard_similarity(shingles):
    texts = [make_random_text(seed, shingles + 4).split() for seed in range(100)]
    pairs = [
        " ".join(words[:length])
        for words in texts
        for length in (None, shingles * 4 // 5 + 4)
    ]
    sketches = ShingleSets.of(Texts.of(pa.array(pairs)), 5).sketches()
    agreement = np.mean(sketches[::2] == sketches[1::2], axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.015) and agreement.std() < 0.05


def test_miss_probability_at_threshold_stays_bounded_with_depth():
    assert miss_probability(0.8, 1) == pytest.approx((0.2 + 0.2**2) / 2)
    assert miss_probability(0.8, 500) == pytest.approx(0.375)
