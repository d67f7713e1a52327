"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Pieces are hash-partitioned into groups of bounded size. Each group is packed with best-fit
decreasing and then refined by local search: underfull sequences swap pieces whenever that increases
the sum of their squared fill levels. This concentrates free space in a few sequences until they are
empty.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.functions.literals import quoted
from tidytill.llm.arrays import to_binary_array, concat_ranges
from tidytill.llm.tasks import (
    Batches,
    Columns,
    select_docs_with_id,
    map_groups,
    map_partitions,
    iter_text_chunks,
)
from tidytill.llm.tokens import ENCODING_CHUNK_BYTES, TextEncoder
from tidytill.operators.joins import lookup_join
from tidytill.runtime.workspace import stage

# Indices of the pieces in one sequence.
Bin = list[int]


def split_documents(docs: DataFrame, encoder: TextEncoder, capacity: int) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, a zero-based ``piece`` index, ``start``, ``length`` and binary ``ids``.
    Only documents longer than ``capacity`` are split, into full pieces plus a remainder. Null or
    empty text yields one piece containing the end token. Duplicate rows yield duplicate pieces.
    Rows without an ID are dropped, extra columns are ignored, and empty input returns no rows.
    """

    def split_partition(batches: Batches) -> Iterator[Columns]:
        for rows, texts in iter_text_chunks(batches, ENCODING_CHUNK_BYTES):
            ids, offsets = encoder.encode(texts)
            piece_counts = -(-np.diff(offsets) // capacity)
            indices = concat_ranges(0, piece_counts)
            bounds = np.append(
                np.repeat(offsets[:-1], piece_counts) + indices * capacity, len(ids)
            )
            doc_ids = np.repeat(rows["doc_id"].to_numpy(), piece_counts)
            yield doc_ids, indices, indices * capacity, np.diff(
                bounds
            ), to_binary_array(ids, bounds)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_partitions(select_docs_with_id(docs), split_partition, schema)


def pack(pieces: DataFrame, capacity: int, group_size: int = 20_000) -> DataFrame:
    """Assign a ``sequence_id`` and contiguous ``offset`` to pieces with ``doc_id`` and ``length``.

    Packing tasks receive lengths rather than payloads, in groups of about ``group_size``. Each group
    leaves at most one sequence that other groups could have filled. Ties are broken by ``doc_id``,
    so the result is independent of partitioning unless a heavily duplicated ID forces its group to
    be rebalanced. Other columns are preserved, but existing ``sequence_id`` and ``offset`` columns
    are overwritten. Empty input returns no rows.

    Raises ``ValueError`` if any length is null or outside the range 1 to ``capacity``.
    """
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    rows = stage(
        pieces.select(
            F.monotonically_increasing_id().alias("row"),
            F.struct(*map(quoted, passthrough_cols)).alias("piece"),
        ),
        "pieces",
    )
    has_valid_length = F.col("piece.length").between(1, capacity)
    total_count, valid_count = rows.select(
        F.count("*"), F.count_if(has_valid_length)
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )
    key_cols = [
        f"piece.{name}" for name in ("doc_id", "piece") if name in passthrough_cols
    ]
    group_count = max(math.ceil(total_count / group_size), 1)
    sizes = rows.select(
        F.pmod(F.xxhash64(*key_cols), group_count).alias("group"),
        F.col("piece.length").cast("bigint").alias("length"),
        *key_cols,
        "row",
    )
    sizes = _rebalance_oversized_groups(sizes, group_count, 2 * group_size)
    sort_keys = [
        ("length", "descending"),
        *((name, "ascending") for name in sizes.columns[2:]),
    ]

    def pack_groups(groups: pa.RecordBatch, offsets: np.ndarray) -> Iterator[Columns]:
        for start, stop in zip(offsets, offsets[1:]):
            group = groups[start:stop].sort_by(sort_keys)
            lengths = group["length"].to_pylist()
            bin_ids, piece_offsets = np.zeros((2, len(lengths)), np.int64)
            for bin_id, items in enumerate(
                consolidate_bins(pack_best_fit(lengths, capacity), lengths, capacity)
            ):
                next_offset = 0
                for item in sorted(items):
                    bin_ids[item], piece_offsets[item] = bin_id, next_offset
                    next_offset += lengths[item]
            yield group["row"], (
                group["group"].to_numpy() << 32
            ) + bin_ids, piece_offsets

    assignments = map_groups(
        sizes, ["group"], pack_groups, "row bigint, sequence_id bigint, offset bigint"
    )
    return rows.join(assignments.hint("shuffle_hash"), "row").select(
        "piece.*", "sequence_id", "offset"
    )


def _rebalance_oversized_groups(
    sizes: DataFrame, group_count: int, max_rows: int
) -> DataFrame:
    """Redistribute the rows of groups larger than ``max_rows`` across all groups."""
    oversized = sizes.groupBy("group").count().filter(F.col("count") > max_rows)
    new_group = F.nvl2("count", F.pmod(F.xxhash64("row"), group_count), "group")
    return (
        lookup_join(sizes, oversized, ["group"], "row")
        .withColumn("group", new_group)
        .drop("count")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``doc_ids``, ``lengths`` and token ``ids``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.length AS lengths",
            "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids)) AS ids",
        )
    )


def pack_best_fit(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each item, in order, to the fullest bin with enough remaining capacity."""
    bins, open_bins = [], []
    for item, length in enumerate(lengths):
        index = bisect_left(open_bins, (length, 0))
        remaining, bin_id = (
            open_bins.pop(index) if index < len(open_bins) else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        if remaining > length:
            insort(open_bins, (remaining - length, bin_id))
    return bins


def consolidate_bins(
    bins: list[Bin], lengths: Sequence[int], capacity: int
) -> list[Bin]:
    """Move items out of the emptiest bins until a full pass no longer reduces the bin count."""
    swap_index = _BinSwapIndex(bins, lengths, capacity)
    min_bins = math.ceil(sum(lengths) / capacity)
    prev_used = math.inf
    while min_bins < swap_index.used < prev_used:
        prev_used = swap_index.used
        for source in np.argsort(swap_index.fills, kind="stable").tolist():
            while swap_index.used > min_bins and swap_index.trade(source):
                pass
    return [items for items in swap_index.bins if items]


class _BinSwapIndex:
    """Tracks underfull bins and the sizes of their swap candidates (subsets of up to two items)."""

    def __init__(self, bins: list[Bin], lengths: Sequence[int], capacity: int):
        self.bins = [list(items) for items in bins]
        self.fills = np.array(
            [sum(lengths[item] for item in items) for items in bins], np.int32
        )
        self.used = len(bins)
        self._lengths, self._capacity = lengths, capacity
        self._offers = self._offers_of(range(len(bins)))

    def trade(self, source: int) -> bool:
        """Apply the move or swap from ``source`` that most increases the squared fills, if any."""
        if not 0 < self.fills[source] < self._capacity:
            return False
        targets, sizes, max_sizes = self._offers
        best_gain, best_swap = 0, None
        for size, source_items in self._bundles(source).items():
            feasible = np.flatnonzero((sizes < size) & (size <= max_sizes))
            feasible = feasible[targets[feasible] != source]
            deltas = size - sizes[feasible].astype(np.int64)
            gains = deltas * (
                self.fills[targets[feasible]] + deltas - self.fills[source]
            )
            if gains.max(initial=0) > best_gain:
                best_gain = gains.max()
                best_swap = (size, source_items, feasible[gains.argmax()])
        if best_swap is None:
            return False
        size, source_items, candidate_index = best_swap
        target = int(targets[candidate_index])
        self._move(self._bundles(target)[sizes[candidate_index]], target, source)
        self._move(source_items, source, target)
        self.used -= not self.bins[source]
        unchanged = self._offers.compress(
            (targets != source) & (targets != target), axis=1
        )
        self._offers = np.hstack([unchanged, self._offers_of([source, target])])
        return True

    def _move(self, items: tuple[int, ...], source: int, target: int) -> None:
        for item in items:
            self.bins[source].remove(item)
            self.bins[target].append(item)
            self.fills[source] -= self._lengths[item]
            self.fills[target] += self._lengths[item]

    def _bundles(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Return one subset of zero to two items from the bin for each distinct total size."""
        by_length = {}
        for item in self.bins[bin_id]:
            by_length.setdefault(self._lengths[item], []).append(item)
        items = [item for same_length in by_length.values() for item in same_length[:2]]
        subsets = (
            subset for count in range(3) for subset in combinations(items, count)
        )
        return {
            sum(self._lengths[item] for item in subset): subset for subset in subsets
        }

    def _offers_of(self, bin_ids: Sequence[int]) -> np.ndarray:
        """Return swap candidates as three rows: bin ID, subset size and maximum incoming size."""
        candidates = [
            (bin_id, size, size + self._capacity - self.fills[bin_id])
            for bin_id in bin_ids
            if 0 < self.fills[bin_id] < self._capacity
            for size in self._bundles(bin_id)
        ]
        return np.array(candidates, np.int32).reshape(-1, 3).T.copy()
