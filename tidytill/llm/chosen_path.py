"""Candidate pair generation for set similarity joins, using the Chosen Path algorithm.

See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). Each run
starts with all sets in one bucket. A bucket samples a few sketch bins and splits on each set's
shingle in those bins, so the probability that two sets stay together at each step equals their
similarity. Small buckets are compared by brute force and large ones are split again, one Spark pass
per level. Runs are added until the target recall is met for pairs at the similarity threshold.

A dense cluster of near duplicates would never split, so when many sets in a large bucket are close
to a random pivot, they are removed from the search. Any set similar to one of them lies within
twice that distance of the pivot, and all such sets are linked to the pivot for later comparison.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.llm.arrays import union_components
from tidytill.llm.shingles import (
    PLANE_WORDS,
    SIGNATURE_BITS,
    SKETCH_SIZE,
    signature_distances,
)
from tidytill.llm.tasks import Columns, map_groups
from tidytill.operators.joins import SideTable, lookup_join, estimate_size_in_bytes
from tidytill.runtime.workspace import stage

# Expected number of child buckets that contain a pair at the threshold. A value just above 1 gives
# such a pair a reasonable chance of surviving to any depth, while dissimilar pairs are pruned.
_BRANCHING_FACTOR = 1.2
_EXPECTED_DEPTH = 8
# Standard deviations by which a sketch may underestimate similarity before the pair is discarded.
_SKETCH_MARGIN = 3.5
# Minimum fraction of a large bucket that must be near its pivot for the bucket to count as dense.
_DENSE_BUCKET_FRACTION = 0.25


def find_candidate_pairs(
    sets: DataFrame, threshold: float, recall: float, bucket_size: int
) -> DataFrame:
    """Return edges that transitively connect sets with similarity of about ``threshold`` or more.

    ``sets`` must have ``node``, ``sketch`` and ``signature`` columns. Each bucket emits fewer edges
    than it has sets, however many of its pairs are similar, because sets are linked to a hub (the
    second node of each pair). Two sets found to be similar therefore share a hub, or one is the hub
    of the other.
    """
    std_dev = math.sqrt(threshold * (1 - threshold) / SKETCH_SIZE)
    tolerance = math.ceil(SKETCH_SIZE * (1 - threshold + _SKETCH_MARGIN * std_dev))
    search = _CandidateSearch(
        sets, _BRANCHING_FACTOR / threshold, tolerance, bucket_size
    )
    miss_rate = 1.0
    num_runs = 0
    depth = _EXPECTED_DEPTH
    while miss_rate > 1 - recall:
        extra_runs = math.ceil(
            math.log((1 - recall) / miss_rate, miss_probability(threshold, depth))
        )
        depth = search.run(range(num_runs, num_runs + extra_runs))
        miss_rate *= miss_probability(threshold, depth) ** extra_runs
        num_runs += extra_runs
    return search.links()


def miss_probability(threshold: float, depth: int) -> float:
    """Return the per-run probability that a pair at the threshold shares no bucket at ``depth``."""
    extra_prob, num_children = math.modf(_BRANCHING_FACTOR / threshold)
    miss_prob = 0.0
    for _ in range(depth):
        child_miss_prob = 1 - threshold * (1 - miss_prob)
        miss_prob = child_miss_prob**num_children * (
            1 - extra_prob + extra_prob * child_miss_prob
        )
    return max(miss_prob, 1e-12)


class _CandidateSearch:
    """Accumulates leaf buckets and pivot links across Chosen Path runs."""

    def __init__(
        self, sets: DataFrame, branching: float, tolerance: int, bucket_size: int
    ):
        self._sets = sets
        self._branching = branching
        self._tolerance = tolerance
        self._is_large = F.col("members") > bucket_size
        self._leaves, self._pivot_links = [], []

    def run(self, seeds: range) -> int:
        """Build one tree per seed in shared Spark passes and return the maximum depth reached."""
        parents = self._sets.withColumn(
            "path", F.explode(F.lit(list(seeds)).cast("array<bigint>"))
        )
        depth = 1
        while True:
            rows = stage(self._children(parents), "paths")
            buckets = stage(_summarize_shared_buckets(rows), "buckets")
            size_bytes, num_large = buckets.select(
                estimate_size_in_bytes(buckets), F.count_if(self._is_large)
            ).first()
            rows = SideTable(buckets, ["path"], size_bytes).join_onto(
                rows, "node", "inner"
            )
            self._leaves.append(rows.filter(~self._is_large).select("path", "node"))
            if not num_large:
                return depth
            parents = self._without_crowds(rows.filter(self._is_large))
            depth += 1

    def links(self) -> DataFrame:
        leaves = reduce(DataFrame.union, self._leaves)
        leaf_signatures = leaves.join(self._sets.select("node", "signature"), "node")
        tolerance = self._tolerance
        leaf_links = map_groups(
            leaf_signatures,
            ["path"],
            lambda batch, offsets: _compare_bucket_pairs(batch, offsets, tolerance),
            "node bigint, other bigint",
        )
        return reduce(DataFrame.union, self._pivot_links, leaf_links)

    def _children(self, parents: DataFrame) -> DataFrame:
        """Split buckets, sampling by path hash so all members and task retries use the same bins."""
        num_draws = F.floor(self._branching + F.pmod(F.xxhash64("path"), 1024) / 1024)
        bin_start = F.pmod(F.xxhash64("path", "draw"), SKETCH_SIZE).cast("int") * 4 + 1
        return parents.withColumn(
            "draw", F.explode(F.sequence(F.lit(1), num_draws))
        ).select(
            F.xxhash64("path", "draw", F.substring("sketch", bin_start, 4)).alias(
                "path"
            ),
            "node",
        )

    def _without_crowds(self, rows: DataFrame) -> DataFrame:
        sets = self._sets.select("node", "sketch", "signature")
        rows = stage(lookup_join(sets, rows, ["node"], "node", "inner"), "large")
        pivots = rows.filter("node = pivot").select(
            "path", F.col("signature").alias("model")
        )
        rows = lookup_join(rows, pivots, ["path"], "node", "inner")
        distance = _signature_distance("signature", "model")
        is_near = distance <= self._tolerance
        is_dense = F.count_if(is_near) >= _DENSE_BUCKET_FRACTION * F.count("*")
        buckets = rows.groupBy("path").agg(is_dense.alias("crowded"))
        rows = lookup_join(rows, buckets, ["path"], "node")
        should_link = F.col("crowded") & (distance <= 2 * self._tolerance)
        self._pivot_links.append(rows.filter(should_link).select("node", "pivot"))
        return rows.filter(~(F.col("crowded") & is_near))


def _summarize_shared_buckets(rows: DataFrame) -> DataFrame:
    """Return the size and a random pivot for each bucket that contains more than one set."""
    pivot = F.min_by("node", F.xxhash64("path", "node")).alias("pivot")
    return (
        rows.groupBy("path")
        .agg(F.count("*").alias("members"), pivot)
        .filter("members > 1")
    )


def _signature_distance(left: str, right: str) -> Column:
    def count_mismatches(word_index: int) -> Column:
        indices = range(word_index, SIGNATURE_BITS * PLANE_WORDS, PLANE_WORDS)
        return F.bit_count(
            F.expr(" | ".join(f"({left}[{n}] ^ {right}[{n}])" for n in indices))
        )

    return sum(map(count_mismatches, range(PLANE_WORDS)))


def _compare_bucket_pairs(
    batch: pa.RecordBatch, offsets: np.ndarray, tolerance: int
) -> Iterator[Columns]:
    """Compare all pairs in each bucket and link each set to the smallest node in its component."""
    nodes = batch["node"].to_numpy()
    signatures = batch["signature"].flatten().to_numpy().reshape(len(nodes), -1)
    # Sort the largest buckets first so that the rows to compare at each lag form a prefix.
    sizes = np.repeat(np.diff(offsets), np.diff(offsets))
    order = np.lexsort([nodes, batch["path"].to_numpy(), -sizes])
    nodes = nodes[order]
    paths = batch["path"].to_numpy()[order]
    sizes = sizes[order]
    signatures = np.ascontiguousarray(signatures[order].T)

    roots = np.arange(len(nodes))
    for lag, count in enumerate(np.searchsorted(-sizes, -np.arange(1, sizes[0])), 1):
        left = slice(count - lag)
        right = slice(lag, count)
        is_near = (
            signature_distances(signatures[:, left], signatures[:, right]) <= tolerance
        )
        to_merge = np.flatnonzero(
            is_near & (paths[left] == paths[right]) & (roots[left] != roots[right])
        )
        if len(to_merge):
            roots = union_components(roots, to_merge, to_merge + lag)
    is_linked = nodes != nodes[roots]
    yield nodes[is_linked], nodes[roots][is_linked]
