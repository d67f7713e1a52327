"""Detect documents contaminated with benchmark items, even when sentences are reordered.

A seed is an n-gram of ``min_tile`` words. Documents and items are joined on shared seeds, and each
candidate pair is matched by greedy string tiling (see ``tiling``). A document is contaminated if
tiles cover enough of an item's words. Two filters keep the join small without false negatives:

- A size-capped Bloom filter of all benchmark seeds reduces each document to the words that could
  be part of a tile. Most documents are filtered out entirely and never shuffled.
- An item's most frequent seeds are not used as join keys, provided they alone cannot reach the
  coverage threshold. This stops a prefix shared by all items from pairing every item with every
  document that contains it.
"""

import string
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.llm.arrays import distinct, to_list_array
from tidytill.llm.tasks import (
    Columns,
    annotate,
    compute_histogram,
    select_docs_with_id,
    map_rows,
)
from tidytill.llm.texts import NON_ASCII, Texts, Words, make_byte_mask
from tidytill.llm.tiling import GAP, find_greedy_tiles
from tidytill.operators.joins import lookup_join
from tidytill.runtime.parallelism import shuffle_partitions
from tidytill.runtime.workspace import stage

_IS_WORD_BYTE = make_byte_mask(
    f"{string.ascii_lowercase}{string.digits}".encode() + NON_ASCII
)
_COUNT_CELLS = 1 << 18
# The Bloom filter uses about 256 bits per seed, capped at 32 MB. Its three probes are bit slices
# of the seed hash.
_FILTER_BITS_PER_SEED = 256
_MAX_FILTER_BITS = 1 << 28
_PROBE_SHIFTS = (0, 18, 36)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, min_tile: int = 5
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag and a match count, ``n_items``.

    ``item_id`` and ``coverage`` describe the matched item with the highest coverage, with ties
    broken by the smallest ID. Both are null for clean documents. See ``find_overlaps`` for edge
    cases.
    """
    best_match = F.min(F.struct((-F.col("coverage")).alias("negated"), "item_id"))
    contaminated_docs = (
        find_overlaps(docs, benchmark, min_coverage, min_tile)
        .groupBy("doc_id")
        .agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            best_match.alias("best"),
        )
    )
    return (
        select_docs_with_id(docs)
        .select("doc_id")
        .distinct()
        .join(contaminated_docs, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "best.item_id AS item_id",
            "-best.negated AS coverage",
        )
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = 0.5, min_tile: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``coverage`` and ``tiles`` for pairs meeting ``min_coverage``.

    Words are lowercased runs of letters and digits. A tile spans at least ``min_tile`` words and
    is described by its word offset in the item, its word offset in the document and its length.

    Texts that are null, empty or shorter than a tile never match, and long texts are not truncated.
    Benchmark items are deduplicated, while each row of ``docs`` is matched independently. Documents
    without an ID are dropped and extra columns are ignored. The result is empty if either input is
    empty.
    """
    spark = docs.sparkSession
    items = _prepare_benchmark_items(benchmark, min_coverage, min_tile)
    broadcast_bloom = spark.sparkContext.broadcast(_build_bloom_filter(items))
    excerpts = annotate(
        select_docs_with_id(docs),
        lambda texts: _extract_candidate_excerpts(
            _words(texts), broadcast_bloom.value, min_tile
        ),
        "seeds array<long>, excerpt array<long>, places array<long>",
        ["doc_id"],
    )
    excerpts = _add_unique_id(excerpts.filter(F.size("seeds") > 0), "row")

    pairs = lookup_join(
        excerpts.select("row", F.explode(F.array_distinct("seeds")).alias("seed")),
        items.select("item", F.explode("telling").alias("seed")),
        ["seed"],
        "row",
        "inner",
    )
    pairs = pairs.select("row", "item").distinct()
    pairs = pairs.join(
        excerpts.drop("seeds").repartition(shuffle_partitions(spark), "row"), "row"
    )
    pairs = lookup_join(
        pairs, items.select("item", "item_id", "words"), ["item"], "row", "inner"
    )

    def match_pairs(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, item_id, words, excerpt, positions in rows:
            tiles = [
                (i, positions[j], n)
                for i, j, n in find_greedy_tiles(words, excerpt, min_tile)
            ]
            coverage = sum(length for _, _, length in tiles) / len(words)
            if coverage >= min_coverage:
                yield doc_id, item_id, coverage, sorted(tiles)

    return map_rows(
        pairs.select("doc_id", "item_id", "words", "excerpt", "places"),
        match_pairs,
        "doc_id long, item_id long, coverage double, "
        "tiles array<struct<item_word: long, doc_word: long, length: long>>",
    )


def _words(texts: Texts) -> Words:
    lowered = texts.lower()
    return lowered.words(lowered.among(_IS_WORD_BYTE))


def _add_unique_id(df: DataFrame, name: str) -> DataFrame:
    return stage(df.withColumn(name, F.monotonically_increasing_id()), f"{name}s")


def _prepare_benchmark_items(
    benchmark: DataFrame, min_coverage: float, ngram_size: int
) -> DataFrame:
    """Compute each item's ``words``, ``seeds`` and join keys (``telling``).

    A document contaminated with an item always contains at least one of its join keys.
    """
    items = benchmark.selectExpr(
        "CAST(item_id AS bigint) AS item_id", "text"
    ).distinct()

    def to_buckets(seeds: np.ndarray) -> np.ndarray:
        return (seeds % np.uint64(_COUNT_CELLS)).view(np.int64)

    counts = compute_histogram(
        benchmark,
        lambda texts: to_buckets(_words(texts).ngrams(ngram_size)[0]),
        _COUNT_CELLS,
    )
    counts = benchmark.sparkSession.sparkContext.broadcast(counts)

    def extract_features(texts: Texts) -> Columns:
        words = _words(texts)
        seeds, starts = words.ngrams(ngram_size)
        offsets = np.searchsorted(starts, words.offsets)
        join_keys = [
            distinct(
                item_seeds[
                    _select_filter_seeds(
                        counts.value[to_buckets(item_seeds)], ngram_size, min_coverage
                    )
                ]
            ).view(np.int64)
            for item_seeds in np.split(seeds, offsets[1:-1])
        ]
        hashes = to_list_array(words.hashes.view(np.int64), words.offsets)
        return hashes, to_list_array(seeds.view(np.int64), offsets), join_keys

    feature_schema = "words array<long>, seeds array<long>, telling array<long>"
    return _add_unique_id(
        annotate(items, extract_features, feature_schema, ["item_id"]), "item"
    )


def _select_filter_seeds(
    frequencies: np.ndarray, ngram_size: int, min_coverage: float
) -> np.ndarray:
    """Return seed indices, dropping the most frequent while they cover less than ``min_coverage``."""
    order = np.argsort(-frequencies, kind="stable")
    covered = set()
    for num_dropped, position in enumerate(order.tolist()):
        covered.update(range(position, position + ngram_size))
        if len(covered) / (len(order) + ngram_size - 1) >= min_coverage:
            return order[num_dropped:]
    return order[:0]


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    seeds = items.select(F.explode("seeds").alias("seed"))
    num_bits = min(
        _FILTER_BITS_PER_SEED << seeds.count().bit_length(), _MAX_FILTER_BITS
    )
    probes = (
        F.shiftrightunsigned("seed", shift).bitwiseAND(num_bits - 1)
        for shift in _PROBE_SHIFTS
    )
    nonzero_words = (
        seeds.select(F.explode(F.array(*probes)).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint8)


def _extract_candidate_excerpts(
    words: Words, bloom: np.ndarray, ngram_size: int
) -> Columns:
    """Return each text's seeds that pass the Bloom filter, with their words and word positions."""
    seeds, starts = words.ngrams(ngram_size)
    for shift in _PROBE_SHIFTS:
        bits = (seeds >> np.uint64(shift)).view(np.int64) & (8 * len(bloom) - 1)
        hits = np.flatnonzero(bloom[bits >> 3] >> (bits & 7).astype(np.uint8) & 1)
        seeds, starts = seeds[hits], starts[hits]
    covered = distinct((starts[:, None] + np.arange(ngram_size)).ravel())
    breaks = np.flatnonzero(np.diff(covered) > 1)
    hashes = np.insert(words.hashes[covered].view(np.int64), breaks + 1, GAP)
    covered = np.insert(covered, breaks + 1, covered[breaks])
    offsets = np.searchsorted(covered, words.offsets)
    return (
        to_list_array(seeds.view(np.int64), np.searchsorted(starts, words.offsets)),
        to_list_array(hashes, offsets),
        to_list_array(covered - words.offsets[words.owners[covered]], offsets),
    )
