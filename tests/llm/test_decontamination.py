"""Test greedy string tiling and benchmark overlap detection against a brute-force reference."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    make_random_text,
    read_table_rows,
    add_conflicting_columns,
)
from tidytill.llm import queries
from tidytill.llm.decontamination import find_overlaps, flag_contaminated
from tidytill.llm.tiling import find_greedy_tiles

TOKENS = st.lists(st.integers(0, 3), max_size=25)


def reference_greedy_tiles(
    pattern: list, text: list, min_length: int
) -> list[tuple[int, int, int]]:
    pattern, text, tiles = [*pattern, 0], [*text, 0], []

    def match_length(p: int, t: int) -> int:
        return next(
            n
            for n, pair in enumerate(zip(pattern[p:], text[t:]))
            if not 0 != pair[0] == pair[1]
        )

    while True:
        starts = (
            (p, t) for p, a in enumerate(pattern) for t, b in enumerate(text) if a == b
        )
        p, t = max(starts, key=lambda start: match_length(*start))
        if (length := match_length(p, t)) < min_length:
            return tiles
        tiles.append((p, t, length))
        pattern[p : p + length] = text[t : t + length] = [0] * length


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())


def benchmark(spark, rows):
    return add_conflicting_columns(make_df(spark, rows, "item_id long, text string"))


@given(TOKENS, TOKENS, st.integers(1, 4))
@settings(deadline=None, max_examples=300)
def test_rolling_hash_tiling_matches_brute_force(pattern, text, min_length):
    text = text + pattern[3:]
    assert find_greedy_tiles(pattern, text, min_length) == reference_greedy_tiles(
        pattern, text, min_length
    )


def test_overlaps_match_all_pairs_tiling(spark, cluster_scale):
    rng = random.Random(1)
    prefix = make_random_text(99, 12)
    items = [f"{prefix} {make_random_text(n, 8 + 3 * n)}" for n in range(12)]

    def make_contaminated_text(n: int) -> str:
        words = replace_random_words(rng.choice(items), n, n % 4).split()
        chunks = [" ".join(words[i : i + 7]) for i in range(0, len(words), 7)] + [
            prefix
        ]
        return f". {make_random_text(200 + n, n % 3)} ".join(
            rng.sample(chunks, rng.randint(1, len(chunks)))
        )

    texts = [make_contaminated_text(n) for n in range(60)]
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, words in enumerate(map(words_of, items)):
            tiles = sorted(reference_greedy_tiles(words, words_of(text), 5))
            if (coverage := sum(tile[2] for tile in tiles) / len(words)) >= 0.5:
                expected.append((doc_id, item_id, coverage, tiles))
    result_df = find_overlaps(
        documents(spark, texts), benchmark(spark, list(enumerate(items)))
    )
    assert len(expected) > 30 and sorted(result_df.collect()) == expected


def test_flag_contaminated_handles_edge_cases_ties_and_exact_threshold(spark):
    item = make_random_text(1, 20)
    words = item.split()
    texts = [
        "!! ".join([*words[12:], "and", *words[:12]]).upper(),
        f"{make_random_text(2, 150_000)} {item}",
        " ".join(words[:10]),
        " ".join(words[:9] * 3),
        *EDGE_CASE_TEXTS,
    ]
    items_df = benchmark(
        spark, [(8, item), (7, item), (7, item), (1, None), (2, ""), (None, "one")]
    )
    result_df = flag_contaminated(
        documents(spark, [*texts, (2, texts[2]), (None, item)]), items_df
    )
    assert sorted(result_df.collect()) == [
        *(
            (doc_id, True, 2, 7, coverage)
            for doc_id, coverage in enumerate([1.0, 1.0, 0.5])
        ),
        *((doc_id, False, 0, None, None) for doc_id in range(3, len(texts))),
    ]


def test_no_contamination_when_either_input_is_empty(spark):
    assert find_overlaps(
        documents(spark, []), benchmark(spark, [(1, make_random_text(1, 9))])
    ).isEmpty()
    assert not flag_contaminated(
        documents(spark, [make_random_text(1, 9)]), benchmark(spark, [])
    ).first()[1]


def test_query_flags_documents_containing_benchmark_items(spark, medium_tables):
    items = [
        " ".join(words_of(row["text"]))
        for row in read_table_rows(medium_tables, "benchmark")
    ]
    texts = {
        row["doc_id"]: " ".join(words_of(row["text"]))
        for row in read_table_rows(medium_tables, "documents")
    }
    verbatim_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    rows = queries.benchmark_leaks(spark, medium_tables).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert len(rows) == len(texts)
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) < 1.3 * len(verbatim_ids)
    )
