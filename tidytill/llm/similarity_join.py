"""Self-join documents on the Jaccard similarity of their word shingles.

1. Deduplicate identical shingle sets, keeping the number of copies of each.
2. Group the sets into neighbourhoods with a chosen-path search over their sketches.
3. Compute exact similarities within each neighbourhood, in tiles of bounded size. A tile emits
   only each set's link count and a spanning forest, never the individual pairs.
4. Assign classes from the connected components of the link graph.

Jaccard distance satisfies the triangle inequality, so most tiles of a large neighbourhood can be
pruned. Its centroid is the set of shingles present in a majority of members. Core sets, those
within half the maximum link distance of the centroid, are all linked to each other and never to
far sets, which lie beyond three times that radius. The sets in between form the rim.

A neighbourhood can also be diffuse, as with the versions of a slowly changing page. Most members
are then far from any centroid, and each is sent only to the blocks that contain its candidates.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    iter_chunk_slices,
    union_components,
)
from tidytill.llm.chosen_path import find_candidate_pairs
from tidytill.llm.shingles import ShingleSets, compute_signatures
from tidytill.llm.tasks import (
    CHUNK_BYTES,
    Columns,
    annotate,
    select_docs_with_id,
    map_groups,
    deduplicate_by_key,
)
from tidytill.llm.texts import Texts
from tidytill.operators.components import connected_components
from tidytill.operators.joins import SideTable, lookup_join
from tidytill.runtime.workspace import releasing_stages, scratch_path, stage
from tidytill.sources.tables import write_table

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
# Each set counts as at least this many shingles, which also bounds the number of sets per block.
_MIN_WEIGHT = 1024
_FAR, _RIM, _CORE = range(3)
# A neighbourhood is diffuse (``sprawls``) if its far members need more blocks than this.
_FEW_BLOCKS = 4
# Sets sharing a MinHash value are assigned to blocks in batches of up to this fraction of a block.
_BATCH_FRACTION = 1 / 16
_MEMBER_COLUMNS = "hood", "node", "copies", "text"


@releasing_stages()
def similarity_join(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    recall: float = 0.999,
    bucket_size: int = 2048,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id`` and ``n_links`` per document.

    Two documents are linked if their similarity is at least ``threshold``. There are no false
    positives, and a pair exactly at the threshold is found with a probability of about ``recall``.
    ``class_id`` is the smallest ``doc_id`` in the class. Buckets of up to ``bucket_size`` sets are
    compared by brute force, and a tile compares two blocks of about ``block_shingles`` shingles.

    Texts are lowercased and split on whitespace, without truncation. Null, empty or blank texts
    have no links. Rows with the same id are deduplicated, keeping the maximum text. Rows with a
    null id are dropped, other columns are ignored, and empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1)")
    docs = deduplicate_by_key(select_docs_with_id(docs))
    sketches = stage(_compute_sketches(docs, shingle_words), "sketched")
    sets = stage(_deduplicate_sets(sketches), "sets")

    candidates = stage(
        find_candidate_pairs(sets, threshold, recall, bucket_size), "candidates"
    )
    roots = connected_components(candidates)
    neighbours = (
        roots.union(roots.select("root").distinct().selectExpr("root AS node", "root"))
        .join(
            sets.selectExpr("node", "copies", "size", "substring(sketch, 1, 4) AS kin"),
            "node",
        )
        .selectExpr("node AS doc_id", "root AS hood", "copies", "size", "kin")
    )
    members = lookup_join(docs, neighbours, ["doc_id"], "doc_id", "inner")
    matches = _verify_candidates(
        members, candidates, threshold, shingle_words, block_shingles
    )
    matches = stage(matches, "found")

    classes = connected_components(matches.select("node", "root"))
    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    linked_sets = (
        sets.select(*_DIGEST_COLUMNS, "node", "copies")
        .join(link_counts, "node", "left")
        .join(classes, "node", "left")
        .selectExpr(
            *_DIGEST_COLUMNS,
            "coalesce(root, node) AS root",
            "copies - 1 + nvl(links, 0) AS links",
        )
        .filter("links > 0")
    )
    all_docs = lookup_join(
        sketches.select("doc_id", *_DIGEST_COLUMNS),
        linked_sets,
        _DIGEST_COLUMNS,
        "doc_id",
    )
    result = all_docs.selectExpr(
        "doc_id", "nvl(root, doc_id) AS class_id", "nvl(links, 0) AS n_links"
    )
    return write_table(result, scratch_path(docs.sparkSession, "classes"))


def _compute_sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    def sketch_batch(texts: Texts) -> Columns:
        sets = ShingleSets.of(texts, shingle_words)
        sketches = sets.sketches()
        row_offsets = np.arange(len(texts) + 1)
        signatures = compute_signatures(sketches)
        return (
            *sets.digests(),
            sets.sizes,
            to_binary_array(sketches.ravel(), row_offsets * sketches.shape[1]),
            to_list_array(signatures.ravel(), row_offsets * signatures.shape[1]),
        )

    schema = "digest_high long, digest_low long, size long, sketch binary, signature array<long>"
    return annotate(docs, sketch_batch, schema, ["doc_id"])


def _deduplicate_sets(sketches: DataFrame) -> DataFrame:
    any_value_aggs = (
        F.any_value(name).alias(name) for name in ("size", "sketch", "signature")
    )
    return (
        sketches.filter("size > 0")
        .groupBy(*_DIGEST_COLUMNS)
        .agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies"), *any_value_aggs
        )
    )


def _verify_candidates(
    members: DataFrame,
    candidates: DataFrame,
    threshold: float,
    shingle_words: int,
    block_shingles: int,
) -> DataFrame:
    """Return verified matches as a ``node``, a connected ``root`` and a partial ``links`` count."""
    members = stage(members.withColumnRenamed("doc_id", "node"), "members")
    weight = F.greatest("size", F.lit(_MIN_WEIGHT))

    def count_blocks(condition: Column) -> Column:
        num_blocks = F.ceil(F.sum(weight * condition.cast("int")) / block_shingles)
        return F.least(num_blocks, F.count_if(condition))

    neighbourhood_sizes = members.groupBy("hood").agg(
        F.count("*").alias("crowd"), count_blocks(F.lit(True)).alias("n")
    )
    neighbourhood_sizes = SideTable.of(
        neighbourhood_sizes.filter("n > 1").drop("n"), ["hood"]
    )
    members = neighbourhood_sizes.join_onto(members, spread_by="node")
    tiles = members.filter("crowd IS NULL").selectExpr(
        *_MEMBER_COLUMNS, "0L AS block", "0L AS other"
    )
    if not neighbourhood_sizes.size:
        return _compare_blocks(tiles, threshold, shingle_words)

    with_rings = stage(
        _assign_distance_rings(
            members.dropna(subset="crowd"), threshold, shingle_words
        ),
        "rings",
    )
    is_core = F.col("ring") == _CORE
    block_counts = (count_blocks(F.col("ring") == ring) for ring in (_FAR, _RIM, _CORE))
    plans = with_rings.groupBy("hood").agg(
        F.array(*accumulate(block_counts, initial=F.lit(0))).alias("firsts"),
        F.min(F.when(is_core, F.col("node"))).alias("core_root"),
        F.sum(F.when(is_core, F.col("copies"))).alias("core_copies"),
    )
    plans = SideTable.of(plans, ["hood"])
    with_blocks = plans.join_onto(with_rings, spread_by="node").selectExpr(
        "*",
        "firsts[ring] + pmod(xxhash64(node), firsts[ring + 1] - firsts[ring]) AS block",
        f"firsts[{_RIM}] > {_FEW_BLOCKS} AS sprawls",
    )
    # Blocks are numbered by ring. Pair rim blocks with all blocks, and core blocks only with the rim.
    block_ranges = (
        with_blocks.filter(f"ring <> {_FAR} OR NOT sprawls")
        .withColumn(
            "start", F.expr(f"if(ring = {_CORE} OR sprawls, firsts[{_RIM}], 0)")
        )
        .withColumn("stop", F.expr(f"firsts[{_CORE} + int(ring = {_RIM})]"))
        .filter("start < stop")
    )
    tiles = tiles.union(
        block_ranges.selectExpr(
            *_MEMBER_COLUMNS, "block", "explode(sequence(start, stop - 1))"
        )
    )
    if plans.rows.filter(F.col("firsts")[_RIM] > _FEW_BLOCKS).count():
        num_batches = F.ceil(F.sum(weight) / (block_shingles * _BATCH_FRACTION))
        tiles = tiles.union(
            _build_far_member_tiles(
                with_blocks.filter("sprawls"), candidates, num_batches
            )
        )
    core_links = with_blocks.filter(is_core).selectExpr(
        "node", "core_root", "core_copies - copies"
    )
    return _compare_blocks(tiles, threshold, shingle_words).union(core_links)


def _build_far_member_tiles(
    members: DataFrame, candidates: DataFrame, num_batches: Column
) -> DataFrame:
    """Build tiles that pair far members with the far and rim members that share a hub with them.

    ``num_batches`` is an aggregate expression for the number of batches per ``kin`` group (sets
    with the same first MinHash value).
    """
    far_members = members.filter(F.col("ring") == _FAR)
    batch_counts = far_members.groupBy("hood", "kin").agg(num_batches.alias("lots"))
    block = F.expr(f"pmod(xxhash64(kin, pmod(xxhash64(node), lots)), firsts[{_RIM}])")
    far_members = (
        lookup_join(far_members, batch_counts, ["hood", "kin"], "node")
        .withColumn("block", block)
        .drop("lots")
    )
    non_core_members = far_members.unionByName(members.filter(F.col("ring") == _RIM))

    hub_edges = candidates.toDF("a", "b").selectExpr(
        "explode(array(a, b)) AS node", "b AS hub"
    )
    hub_edges = stage(
        hub_edges.distinct().join(
            non_core_members.select("node", "block", "ring"), "node"
        ),
        "spokes",
    )
    hub_blocks = hub_edges.selectExpr(
        "hub", "block AS other", "ring AS other_ring"
    ).distinct()
    target_blocks = lookup_join(hub_edges, hub_blocks, ["hub"], "node", "inner")
    target_blocks = (
        target_blocks.filter(f"{_FAR} IN (ring, other_ring)")
        .select("node", "other")
        .distinct()
    )
    return non_core_members.join(target_blocks, "node").select(
        *_MEMBER_COLUMNS, "block", "other"
    )


def _assign_distance_rings(
    members: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Add a ``ring`` column based on each member's distance from its neighbourhood centroid."""

    def extract_shingles(texts: Texts) -> Columns:
        sets = ShingleSets.of(texts, shingle_words)
        return [to_list_array(sets.hashes.view(np.int64), sets.offsets)]

    with_shingles = annotate(
        members, extract_shingles, "shingles array<long>", members.columns
    )
    centroids = (
        with_shingles.select("hood", "crowd", F.explode("shingles").alias("shingle"))
        .groupBy("hood", "crowd", "shingle")
        .count()
        .filter("2 * count > crowd")
        .groupBy("hood")
        .agg(F.collect_list("shingle").alias("centre"))
    )
    distance = F.expr("1 - common / (size + size(centre) - common)") / (
        1 - threshold + 1e-9
    )
    # Both cutoffs slightly widen the rim, so rounding errors can only cause extra comparisons.
    ring = F.when(distance < 0.499, _CORE).when(distance < 1.501, _RIM).otherwise(_FAR)
    return (
        lookup_join(with_shingles, centroids, ["hood"], "node")
        .withColumn("common", F.array_size(F.array_intersect("shingles", "centre")))
        .select(*members.columns, ring.alias("ring"))
    )


def _compare_blocks(
    tiles: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Compare the sets in each ``block`` with those in each ``other`` block it is paired with."""
    return map_groups(
        tiles.selectExpr(
            "*", "least(block, other) AS low", "greatest(block, other) AS high"
        ),
        ["hood", "low", "high"],
        lambda rows, offsets: _compare_tiles(rows, offsets, threshold, shingle_words),
        "node bigint, root bigint, links bigint",
    )


def _compare_tiles(
    rows: pa.RecordBatch, offsets: np.ndarray, threshold: float, shingle_words: int
) -> Iterator[Columns]:
    tile_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    rows = rows.take(
        np.lexsort([rows["node"].to_numpy(), rows["block"].to_numpy(), tile_ids])
    )
    nodes, copies, blocks = (
        rows[name].to_numpy() for name in ("node", "copies", "block")
    )
    roots = nodes.copy()
    link_counts = np.zeros(len(nodes), np.int64)
    is_diagonal = rows["low"].to_numpy() == rows["high"].to_numpy()
    is_low_block = rows["low"].to_numpy() == blocks

    byte_offsets = lengths_to_offsets(pc.binary_length(rows["text"]).to_numpy())[
        offsets
    ]
    for chunk in iter_chunk_slices(byte_offsets, CHUNK_BYTES):
        bounds = offsets[chunk.start : chunk.stop + 1]
        sets = ShingleSets.of(
            Texts.of(rows["text"][bounds[0] : bounds[-1]]), shingle_words
        )
        for start, stop in zip(bounds, bounds[1:]):
            tile = slice(start, stop)
            split = is_low_block[start:stop].sum()
            left = slice(0, split)
            right = slice(0 if is_diagonal[start] else split, stop - start)
            similarities = sets[start - bounds[0] : stop - bounds[0]].similarities(
                left, right
            )
            a, b = np.nonzero(similarities >= threshold)
            a, b = a[a < b + right.start], b[a < b + right.start] + right.start
            np.add.at(link_counts[tile], a, copies[tile][b])
            np.add.at(link_counts[tile], b, copies[tile][a])
            roots[tile] = nodes[tile][union_components(np.arange(stop - start), a, b)]
    yield nodes[link_counts > 0], roots[link_counts > 0], link_counts[link_counts > 0]
