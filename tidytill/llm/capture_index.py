"""A sorted index for locating the captures of a URL without a full scan.

Entries are sorted by ``url_sort_key`` and page ID, and split into gzip blocks of JSON lines.
Each index file ends with a sparse directory holding the first key and byte range of each block.
A small Parquet manifest lists the files. A lookup binary-searches a directory for its block,
reads only that byte range, and binary-searches the block for its entries.
"""

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.llm import urls
from tidytill.llm.storage import RangeReader, task_file
from tidytill.llm.tasks import map_rows
from tidytill.sources.tables import read_parquet

# Schema shared by record, block and directory entries: a key, a page ID and a byte range.
_ENTRY_SCHEMA = "key string, page_id bigint, file string, offset bigint, length bigint"
_LEAST_ID = -(1 << 63)
_GREATEST_ID = (1 << 63) - 1


def write_index(
    captures_df: DataFrame, index_dir: str, entries_per_block: int = 1000
) -> None:
    """Write an index of rows with ``url``, a unique ``page_id``, a byte range and ``revisit``."""

    def write_partition(entries: Iterator[tuple]) -> Iterator[tuple]:
        if not (block := list(islice(entries, entries_per_block))):
            return
        directory = []
        with task_file(f"{index_dir}/blocks", ".idx.gz") as (name, file):
            while block:
                directory.append(
                    (
                        *block[0][:2],
                        name,
                        file.tell(),
                        file.write(_compress_entries(block)),
                    )
                )
                block = list(islice(entries, entries_per_block))
            manifest_entry = (
                *directory[0][:2],
                name,
                file.tell(),
                file.write(_compress_entries(directory)),
            )
        yield manifest_entry

    entries_df = captures_df.select(
        urls.url_sort_key(F.col("url")).alias("key"),
        "page_id",
        "file",
        "offset",
        "length",
        "revisit",
    )
    sorted_df = entries_df.repartitionByRange("key", "page_id").sortWithinPartitions(
        "key", "page_id"
    )
    map_rows(sorted_df, write_partition, _ENTRY_SCHEMA).write.parquet(
        f"{index_dir}/files"
    )


def look_up(requests_df: DataFrame, index_dir: str) -> DataFrame:
    """Look up entries by ``url`` and ``page_id``. A null ID matches every capture of the URL."""
    spark = requests_df.sparkSession
    # The manifest has only one row per task that wrote the index.
    manifest_rows = read_parquet(
        spark, f"{index_dir}/files", ["key", "page_id"]
    ).collect()
    manifest_broadcast = spark.sparkContext.broadcast(sorted(map(list, manifest_rows)))

    def find_blocks(requests: Iterator[tuple]) -> Iterator[tuple]:
        with RangeReader(f"{index_dir}/blocks") as reader:
            read_entries = _make_cached_reader(reader)
            for key, min_id, max_id in requests:
                for _, _, *directory in _find_candidate_blocks(
                    manifest_broadcast.value, key, min_id, max_id
                ):
                    for _, _, *block in _find_candidate_blocks(
                        read_entries(*directory), key, min_id, max_id
                    ):
                        yield *block, key, min_id, max_id

    def find_entries(requests: Iterator[tuple]) -> Iterator[list]:
        with RangeReader(f"{index_dir}/blocks") as reader:
            read_entries = _make_cached_reader(reader)
            for *block, key, min_id, max_id in requests:
                entries = read_entries(*block)
                start = bisect_left(entries, [key, min_id], key=_place)
                yield from entries[
                    start : bisect_right(entries, [key, max_id], key=_place)
                ]

    key_ranges_df = requests_df.select(
        urls.url_sort_key(F.col("url")).alias("key"),
        F.coalesce("page_id", F.lit(_LEAST_ID)).alias("low"),
        F.coalesce("page_id", F.lit(_GREATEST_ID)).alias("high"),
    ).distinct()
    sorted_df = key_ranges_df.repartitionByRange("key", "low").sortWithinPartitions(
        "key", "low"
    )
    blocks_df = map_rows(
        sorted_df,
        find_blocks,
        "file string, offset long, length long, key string, low long, high long",
    )
    # Repartition by block to read each one once and avoid skew from URLs with many captures.
    partitioned_df = blocks_df.repartition("file", "offset").sortWithinPartitions(
        "file", "offset"
    )
    return map_rows(partitioned_df, find_entries, f"{_ENTRY_SCHEMA}, revisit boolean")


def _place(entry: Sequence) -> Sequence:
    return entry[:2]


def _find_candidate_blocks(
    sparse_index: list[list], key: str, min_id: int, max_id: int
) -> list[list]:
    """Return the sparse index entries whose blocks or files may contain ``key`` in the ID range."""
    start = max(bisect_right(sparse_index, [key, min_id], key=_place) - 1, 0)
    return sparse_index[start : bisect_right(sparse_index, [key, max_id], key=_place)]


def _compress_entries(entries: Iterable[Sequence]) -> bytes:
    return gzip.compress(
        "".join(f"{json.dumps(entry)}\n" for entry in entries).encode(), 6, mtime=0
    )


def _make_cached_reader(reader: RangeReader) -> Callable[[str, int, int], list[list]]:
    @lru_cache(maxsize=2)
    def read_entries(name: str, offset: int, length: int) -> list[list]:
        lines = gzip.decompress(reader.read(name, offset, length)).splitlines()
        return json.loads(b"[%s]" % b",".join(lines))

    return read_entries
