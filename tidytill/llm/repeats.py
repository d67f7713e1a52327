"""Exact substring deduplication across documents, using a partitioned suffix array.

A window is a substring of the minimum match length. Its anchor (minimizer) is the substring of
about half that length with the smallest hash. Equal windows have equal anchors, so the suffix array
can be partitioned by anchor into independent buckets. Consecutive windows usually share an anchor
and are shuffled together as one segment. Documents are shuffled once into shards, which are then
read in three passes:

1. Each shard emits its anchors, which are counted to find those that repeat in the corpus.
2. Segments with repeated anchors are shuffled to the buckets. Each bucket sorts its suffixes and
   uses their longest previous factors to find windows that also occur in an earlier document.
3. Each shard removes those windows.

Hashes are only used for partitioning; matches always compare bytes. A hot anchor, one too frequent
for a single task, is repartitioned by the hash of each full window, and a shard sends only its
first occurrence of each such window.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from tidytill.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    to_list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    iter_chunk_slices,
)
from tidytill.llm.suffixes import longest_previous_factors, build_suffix_array
from tidytill.llm.tasks import (
    Columns,
    resolve_arrow_schema,
    select_docs_with_id,
    to_record_batch,
    ship_library,
)
from tidytill.llm.texts import Texts
from tidytill.runtime.parallelism import shuffle_partitions

# Windows per segment are limited by the bit width of the match mask.
_MAX_WINDOWS = 32
_SEGMENT_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("start", "<u4"), ("part", "<u2"), ("windows", "i1")]
)
_MATCH_DTYPE = np.dtype([("start", "<u4"), ("mask", "<u4")])
_STEP = 1 << 16
# Messages shrink as the bucket count grows. Those below this size are sent uncompressed.
_MIN_COMPRESSION_BYTES = 256

_ANCHORS_SCHEMA = "bucket long, shard long, anchors binary, counts binary"
_SHARED_ANCHORS_SCHEMA = "shard long, bucket long, anchors binary, hot binary"
_SEGMENTS_SCHEMA = "bucket long, shard long, segments binary, bytes binary"
_MATCHES_SCHEMA = "shard long, matches binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def deduplicate_substrings(
    docs: DataFrame,
    min_length: int = 50,
    shard_bytes: int = 4 << 20,
    hot_count: int = 1 << 15,
) -> DataFrame:
    """Remove long substrings that also occur in an earlier document.

    Returns ``doc_id``, ``n_bytes``, the ``removed`` spans and the ``kept`` bytes for each row.

    A byte is removed if it is part of a ``min_length``-byte UTF-8 window that also occurs in a
    document with a smaller id, so the first occurrence is always kept. Spans are maximal runs of
    removed bytes with an exclusive end, and may split a multi-byte character. Anchors with more
    than ``hot_count`` segments are split to limit skew.

    Null text is treated as empty, and long texts are never split across shards. Duplicates within
    a document are kept. Rows with the same id each produce a result and are not deduplicated
    against each other. Rows with a null id are dropped, other columns are ignored, and empty input
    returns no rows.
    """
    spark = docs.sparkSession
    docs = select_docs_with_id(docs)
    ship_library(spark)
    total_bytes = docs.select(F.sum(F.octet_length("text") + 64)).first()[0]
    num_shards = math.ceil((total_bytes or 1) / shard_bytes)
    stages = _DedupStages(min_length, num_shards, hot_count)

    def repartition_and_group(df: DataFrame, key: str) -> GroupedData:
        return df.repartition(shuffle_partitions(spark), key).groupBy(key)

    def apply_to_groups(
        groups: GroupedData, func: Callable[[pa.Table], Columns], schema: str
    ) -> DataFrame:
        arrow_schema = resolve_arrow_schema(schema)
        return groups.applyInArrow(
            lambda rows: pa.table(to_record_batch(func(rows), arrow_schema)), schema
        )

    def apply_to_shards(
        messages_df: DataFrame, func: Callable[..., Columns], schema: str
    ) -> DataFrame:
        arrow_schema = resolve_arrow_schema(schema)
        return shards.cogroup(repartition_and_group(messages_df, "shard")).applyInArrow(
            lambda rows, messages: pa.table(
                to_record_batch(func(rows, messages), arrow_schema)
            ),
            schema,
        )

    shards = repartition_and_group(
        docs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), num_shards)), "shard"
    )
    anchors = apply_to_groups(shards, stages.report_anchors, _ANCHORS_SCHEMA)
    shared_anchors = apply_to_groups(
        repartition_and_group(anchors, "bucket"),
        stages.find_shared,
        _SHARED_ANCHORS_SCHEMA,
    )
    segments = apply_to_shards(shared_anchors, stages.send_segments, _SEGMENTS_SCHEMA)
    matches = apply_to_groups(
        repartition_and_group(segments, "bucket"),
        stages.match_segments,
        _MATCHES_SCHEMA,
    )
    return apply_to_shards(matches, stages.cut_out, _RESULT_SCHEMA)


@dataclass(frozen=True)
class _DedupStages:
    """Per-shard and per-bucket stages. Keys are packed as ``bucket << 32 | 32-bit hash``."""

    length: int
    buckets: int
    hot_count: int

    def report_anchors(self, shard: pa.Table) -> Columns:
        keys = np.sort(self._segments(_read(shard)[1])[0])
        run_offsets = find_run_offsets(keys)
        keys = keys[run_offsets[:-1]]
        buckets, offsets = _group_by_destination(keys >> 32)
        payload = keys.astype(np.uint32), np.diff(run_offsets).astype(np.uint32)
        return (
            buckets,
            _repeat_group_key(shard, "shard", buckets),
            *(to_binary_array(v, offsets) for v in payload),
        )

    def find_shared(self, bucket: pa.Table) -> Columns:
        anchors, shards = _unpack_messages(bucket, "anchors", np.uint32, "shard")
        _, anchor_ids = np.unique(anchors, return_inverse=True)
        totals = np.bincount(
            anchor_ids, _unpack_messages(bucket, "counts", np.uint32, "shard")[0]
        )[anchor_ids]
        shards, offsets = _group_by_destination(shards[totals > 1])
        payload = anchors[totals > 1], totals[totals > 1] > self.hot_count
        return (
            shards,
            _repeat_group_key(bucket, "bucket", shards),
            *(to_binary_array(v, offsets) for v in payload),
        )

    def send_segments(self, shard: pa.Table, messages: pa.Table) -> Columns:
        doc_ids, texts = _read(shard)
        keys, starts, window_counts = self._segments(texts)
        anchors, buckets = _unpack_messages(messages, "anchors", np.uint32, "bucket")
        shared_keys = buckets << 32 | anchors
        hot_mask = _unpack_messages(messages, "hot", bool, "bucket")[0]
        is_regular = _is_in(keys, shared_keys[~hot_mask])
        is_hot = _is_in(keys, shared_keys[hot_mask])
        parts = [(keys[is_regular], starts[is_regular], window_counts[is_regular])]
        shard_key = shard["shard"][0].as_py() << 32
        parts += self._split(
            texts, doc_ids, starts[is_hot], window_counts[is_hot], shard_key
        )
        keys, starts, window_counts = map(np.concatenate, zip(*parts))

        order = np.argsort(keys >> 32 << 32 | starts)
        keys = keys[order]
        starts = starts[order]
        window_counts = window_counts[order]
        segments = np.empty(len(keys), _SEGMENT_DTYPE)
        segments["doc_id"] = doc_ids[
            np.searchsorted(texts.offsets, starts, "right") - 1
        ]
        segments["start"], segments["part"], segments["windows"] = (
            starts,
            keys,
            window_counts,
        )
        buckets, offsets = _group_by_destination(keys >> 32)
        contents = _compress_spans(texts, starts, self._sizes(segments), offsets)
        return (
            buckets,
            _repeat_group_key(shard, "shard", buckets),
            to_binary_array(segments, offsets),
            contents,
        )

    def match_segments(self, bucket: pa.Table) -> Columns:
        segments, shards = _unpack_messages(bucket, "segments", _SEGMENT_DTYPE, "shard")
        offsets = (
            lengths_to_offsets(pc.binary_length(bucket["segments"]).to_numpy())
            // _SEGMENT_DTYPE.itemsize
        )
        contents = _decompress_spans(
            bucket["bytes"].combine_chunks(), self._sizes(segments), offsets
        )
        window_counts = segments["windows"].astype(np.int64)
        masks = np.where(window_counts < 0, (1 << np.abs(window_counts)) - 1, 0)

        candidates = np.flatnonzero(window_counts > 0)
        candidates = candidates[np.argsort(segments["part"][candidates], kind="stable")]
        part_offsets = find_run_offsets(segments["part"][candidates])
        for chunk in iter_chunk_slices(
            lengths_to_offsets(window_counts[candidates])[part_offsets], _STEP // 4
        ):
            indices = candidates[part_offsets[chunk.start] : part_offsets[chunk.stop]]
            texts = Texts.of(contents.take(indices))
            counts = window_counts[indices]
            order, lcp = build_suffix_array(
                texts, concat_ranges(texts.offsets[:-1], counts), self.length
            )
            suffix_doc_ids = np.repeat(segments["doc_id"][indices], counts)[order]
            is_duplicate = np.empty(len(order), np.int64)
            is_duplicate[order] = (
                longest_previous_factors(suffix_doc_ids, lcp, self.length) > 0
            )
            masks[indices] = np.add.reduceat(
                is_duplicate << concat_ranges(0, counts),
                lengths_to_offsets(counts)[:-1],
            )

        matches = np.empty(np.count_nonzero(masks), _MATCH_DTYPE)
        matches["start"], matches["mask"] = (
            segments["start"][masks > 0],
            masks[masks > 0],
        )
        shards, offsets = _group_by_destination(shards[masks > 0])
        return shards, to_binary_array(matches, offsets)

    def cut_out(self, shard: pa.Table, messages: pa.Table) -> Columns:
        doc_ids, texts = _read(shard)
        matches, _ = _unpack_messages(messages, "matches", _MATCH_DTYPE, "shard")
        is_removed = np.zeros(len(texts.raw), bool)
        for bit in range(_MAX_WINDOWS):
            is_removed[matches["start"][(matches["mask"] >> bit & 1) > 0] + bit] = True
        for shift in _doubling_shifts(self.length):
            is_removed[shift:] |= is_removed[:-shift]

        starts, ends = texts.runs(is_removed)
        span_offsets = np.searchsorted(starts, texts.offsets)
        doc_starts = texts.offsets[texts.owners(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        deduplicated = to_binary_array(
            texts.data[~is_removed],
            texts.offsets - lengths_to_offsets(ends - starts)[span_offsets],
        )
        return (
            doc_ids,
            np.diff(texts.offsets),
            to_list_array(spans, span_offsets),
            deduplicated,
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        mixed = (mix64(hashes) >> np.uint64(1)).view(np.int64)
        return (mixed >> 32) % self.buckets << 32 | mixed & 0xFFFFFFFF

    def _sizes(self, segments: np.ndarray) -> np.ndarray:
        """Return payload sizes. Negative ``windows`` marks a known duplicate with no payload."""
        window_counts = segments["windows"].astype(np.int64)
        return np.where(window_counts > 0, window_counts + self.length - 1, 0)

    def _segments(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the key, start offset and window count of each segment."""
        doc_window_counts = np.maximum(np.diff(texts.offsets) - self.length + 1, 0)
        limits = texts.offsets[:-1] + doc_window_counts
        is_boundary = np.zeros(len(texts.raw) + 1, bool)
        is_boundary[texts.offsets] = is_boundary[limits] = True
        total_windows = max(len(texts.raw) - self.length + 1, 0)
        starts = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        for start in range(0, total_windows, _STEP):
            hashes = _anchor_hashes(
                texts, start, min(_STEP, total_windows - start), self.length
            )
            is_new_anchor = np.append(True, hashes[1:] != hashes[:-1])
            run_starts = np.flatnonzero(
                is_new_anchor | is_boundary[start : start + len(hashes)]
            )
            starts.append(start + run_starts)
            anchors.append(hashes[run_starts])
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        run_lengths = np.diff(starts, append=total_windows) * (
            starts < limits[texts.owners(starts)]
        )
        segment_counts = -(-run_lengths // _MAX_WINDOWS)
        offsets_in_run = concat_ranges(0, segment_counts) * _MAX_WINDOWS
        window_counts = np.minimum(
            np.repeat(run_lengths, segment_counts) - offsets_in_run, _MAX_WINDOWS
        )
        return (
            np.repeat(self._keys(anchors), segment_counts),
            np.repeat(starts, segment_counts) + offsets_in_run,
            window_counts,
        )

    def _split(
        self,
        texts: Texts,
        doc_ids: np.ndarray,
        starts: np.ndarray,
        window_counts: np.ndarray,
        shard_key: int,
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Split segments with hot anchors into single windows, each keyed by its own hash.

        Duplicates found within the shard are routed by ``shard_key``, which differs per shard.
        """
        is_dup_segment = _flag_duplicate_spans(
            texts, doc_ids, starts, starts + window_counts + self.length - 1
        )
        window_starts = concat_ranges(
            starts[~is_dup_segment], window_counts[~is_dup_segment]
        )
        is_dup_window = _flag_duplicate_spans(
            texts, doc_ids, window_starts, window_starts + self.length
        )
        keys = np.where(
            is_dup_window,
            shard_key,
            self._keys(texts.hash(window_starts, window_starts + self.length)),
        )
        return [
            (
                np.full(is_dup_segment.sum(), shard_key),
                starts[is_dup_segment],
                -window_counts[is_dup_segment],
            ),
            (keys, window_starts, np.where(is_dup_window, -1, 1)),
        ]


def _anchor_hashes(
    texts: Texts, start: int, num_windows: int, window_length: int
) -> np.ndarray:
    """Return the anchor hash for each of ``num_windows`` consecutive windows."""
    anchor_length = max(window_length // 16 * 8, min(window_length, 8))
    num_candidates = window_length - anchor_length + 1
    octets = texts.octets[start : start + num_windows + window_length - 1] << np.uint64(
        8 * max(8 - anchor_length, 0)
    )
    hashes = np.zeros(num_windows + num_candidates - 1, np.uint64)
    for shift in range(0, anchor_length, 8):
        hashes ^= octets[shift : shift + len(hashes)]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
    for shift in _doubling_shifts(num_candidates):
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
    return hashes


def _doubling_shifts(width: int) -> list[int]:
    """Return the shifts that grow a sliding window from 1 to ``width`` by repeated doubling."""
    return [min(1 << n, width - (1 << n)) for n in range((width - 1).bit_length())]


def _flag_duplicate_spans(
    texts: Texts, doc_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Flag spans whose bytes match a span in an earlier document. Spans must be sorted by start."""
    chunk_starts = range(0, max(len(starts), 1), _STEP // 4)
    spans = (
        texts.take(starts[i : i + chunk_starts.step], ends[i : i + chunk_starts.step])
        for i in chunk_starts
    )
    codes = pa.concat_arrays(list(spans)).dictionary_encode().indices.to_numpy()
    span_doc_ids = doc_ids[texts.owners(starts)]
    return span_doc_ids > span_doc_ids[np.unique(codes, return_index=True)[1]][codes]


def _read(shard: pa.Table) -> tuple[np.ndarray, Texts]:
    """Return a shard's document ids and texts in a deterministic order."""
    rows = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return rows["doc_id"].to_numpy(), Texts.of(rows["text"])


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _group_by_destination(destinations: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return message destinations and offsets, with one message per run of equal destinations."""
    offsets = find_run_offsets(destinations)
    return destinations[offsets[:-1]], offsets


def _compress_spans(
    texts: Texts, starts: np.ndarray, sizes: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Pack span bytes into messages and compress the large ones.

    ``offsets`` holds the index of the first span in each message.
    """
    byte_offsets = lengths_to_offsets(sizes)[offsets]
    compress = zstandard.ZstdCompressor(1).compress
    messages = [pa.array([], pa.binary())]
    for chunk in iter_chunk_slices(byte_offsets, _STEP):
        spans = slice(offsets[chunk.start], offsets[chunk.stop])
        chunk_offsets = (
            byte_offsets[chunk.start : chunk.stop + 1] - byte_offsets[chunk.start]
        )
        uncompressed = to_binary_array(
            texts.data[concat_ranges(starts[spans], sizes[spans])], chunk_offsets
        )
        messages.append(
            _convert_large_messages(uncompressed, np.diff(chunk_offsets), compress)
        )
    return pa.concat_arrays(messages)


def _decompress_spans(
    messages: pa.Array, sizes: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return the bytes of each span from messages built by ``_compress_spans``."""
    byte_offsets = lengths_to_offsets(sizes)
    decompress = zstandard.ZstdDecompressor().decompress
    uncompressed = _convert_large_messages(
        messages, np.diff(byte_offsets[offsets]), decompress
    )
    return to_binary_array(Texts.of(uncompressed).data, byte_offsets)


def _convert_large_messages(
    messages: pa.Array,
    uncompressed_sizes: np.ndarray,
    convert: Callable[[bytes], bytes],
) -> pa.Array:
    is_large = pa.array(uncompressed_sizes >= _MIN_COMPRESSION_BYTES)
    converted = pa.array(
        map(convert, messages.filter(is_large).to_pylist()), messages.type
    )
    return pc.replace_with_mask(messages, is_large, converted)


def _repeat_group_key(
    group: pa.Table, key_col: str, messages: np.ndarray
) -> np.ndarray:
    """Repeat the group key once per outgoing message to identify its source."""
    return np.full(len(messages), group[key_col][0].as_py())


def _unpack_messages(
    messages: pa.Table, value_col: str, dtype, key_col: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a binary column and the message key for each value."""
    column = Texts.of(messages[value_col])
    counts = np.diff(column.offsets) // np.dtype(dtype).itemsize
    return np.frombuffer(column.raw, dtype), np.repeat(
        messages[key_col].to_numpy(), counts
    )
