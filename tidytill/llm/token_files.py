"""Store a corpus as compressed token ids in document order, split into blocks for parallel reads.

Directory layout:

- ``data``: files whose names sort in document order. Each file is a sequence of frames, each with
  a magic number, a length and a CRC-32. The first frame is the file's token frequency table,
  shared by all its blocks. Each remaining frame is a block: the document count, document ids,
  document lengths and entropy-coded token ids (see ``rans``). All numbers are little-endian.
- ``blocks``: a Parquet index of each block's location and global token offset. It is written
  last, so a directory without it is incomplete.

Per-file frequency tables allow single-pass tokenization and independent decoding of each file.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidytill.llm.arrays import to_binary_array, lengths_to_offsets, iter_chunk_slices
from tidytill.llm.rans import FrequencyTable
from tidytill.llm.storage import (
    CorruptFileError,
    RangeReader,
    task_file,
    resolve_new_output_dir,
)
from tidytill.llm.tasks import (
    Batches,
    Columns,
    select_docs_with_id,
    map_partitions,
    iter_text_chunks,
)
from tidytill.llm.tokens import ENCODING_CHUNK_BYTES, TextEncoder
from tidytill.operators.ranking import running_totals
from tidytill.runtime.filesystem import Location
from tidytill.runtime.parallelism import shuffle_partitions
from tidytill.runtime.workspace import stage
from tidytill.sources.tables import read_parquet

_MAGIC = b"TOK1"
_FRAME_HEADER = struct.Struct("<4sQI")
_BLOCK_INDEX_SCHEMA = """
    file string, table_length bigint, offset bigint, length bigint,
    first_doc bigint, last_doc bigint, n_tokens bigint
"""
_FULL_ID_RANGE = (-(1 << 63), (1 << 63) - 1)


class _Block(NamedTuple):
    doc_ids: np.ndarray
    lengths: np.ndarray
    ids: np.ndarray


def write_token_files(
    docs: DataFrame,
    path: str,
    encoder: TextEncoder,
    block_tokens: int = 1 << 20,
    file_tokens: int = 1 << 24,
) -> None:
    """Tokenize documents and write them to a new directory in ascending ``doc_id`` order.

    A block holds whole documents: at most ``block_tokens`` tokens, or one oversized document.
    Files roll over after the block that reaches ``file_tokens``, and each task buffers one file's
    tokens at a time.

    Null or empty text is stored as just the end-of-text token. Rows with duplicate ids are all
    stored, ordered by text. Rows with a null id are dropped, other columns are ignored, and empty
    input produces a directory with no blocks.
    """
    output_dir = resolve_new_output_dir(docs.sparkSession, path)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        pending, pending_tokens, file_index = [], 0, 0
        for block in _encode_blocks(batches, encoder, block_tokens):
            pending.append(block)
            pending_tokens += len(block.ids)
            if pending_tokens >= file_tokens:
                yield _write_file(
                    pending, f"{output_dir}/data", file_index, encoder.id_count
                )
                pending = []
                pending_tokens = 0
                file_index = file_index + 1
        if pending:
            yield _write_file(
                pending, f"{output_dir}/data", file_index, encoder.id_count
            )

    sorted_docs = (
        select_docs_with_id(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    blocks = stage(
        map_partitions(sorted_docs, write_partition, _BLOCK_INDEX_SCHEMA), "blocks"
    )
    index_df = running_totals(blocks, ["file", "offset"], {"start": F.col("n_tokens")})
    index_df.withColumn("start", F.expr("start - n_tokens")).write.parquet(
        f"{output_dir}/blocks"
    )


def read_token_files(
    spark: SparkSession, path: str, doc_range: tuple[int, int] = _FULL_ID_RANGE
) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and binary ``ids``.

    Only the blocks and token spans for documents in ``doc_range`` (inclusive) are decoded.
    A checksum mismatch fails the job with ``CorruptFileError``.
    """
    input_dir, (min_id, max_id) = Location(spark, path).uri, doc_range
    blocks = read_parquet(
        spark, f"{input_dir}/blocks", ["file", "offset", "length", "start"]
    )
    blocks = blocks.filter(
        (F.col("last_doc") >= min_id) & (F.col("first_doc") <= max_id)
    )

    def read_partition(batches: Batches) -> Iterator[Columns]:
        with RangeReader(f"{input_dir}/data") as reader:

            @lru_cache(maxsize=1)
            def load_frequency_table(name: str, length: int) -> FrequencyTable:
                return FrequencyTable.from_bytes(_read_frame(reader, name, 0, length))

            for block in chain.from_iterable(batch.to_pylist() for batch in batches):
                body = _read_frame(
                    reader, block["file"], block["offset"], block["length"]
                )
                num_docs = int.from_bytes(body[:8], "little")
                doc_ids, lengths = np.frombuffer(body, "<i8", 2 * num_docs, 8).reshape(
                    2, num_docs
                )
                start, stop = doc_ids.searchsorted(min_id), doc_ids.searchsorted(
                    max_id, "right"
                )
                offsets = lengths_to_offsets(lengths)[start : max(start, stop) + 1]
                table = load_frequency_table(block["file"], block["table_length"])
                ids = table.decode(body[8 + 16 * num_docs :], offsets[0], offsets[-1])
                yield (
                    doc_ids[start:stop],
                    block["start"] + offsets[:-1],
                    np.diff(offsets),
                    to_binary_array(ids, offsets - offsets[0]),
                )

    # Each index row represents megabytes of work, so Spark must not coalesce partitions by size.
    partitioned_blocks = blocks.repartitionByRange(shuffle_partitions(spark), "start")
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_partitions(
        partitioned_blocks.sortWithinPartitions("start"), read_partition, schema
    )


def _encode_blocks(
    batches: Batches, encoder: TextEncoder, block_tokens: int
) -> Iterator[_Block]:
    for rows, texts in iter_text_chunks(batches, ENCODING_CHUNK_BYTES):
        ids, offsets = encoder.encode(texts)
        ids = ids.astype(np.min_scalar_type(encoder.id_count))
        doc_ids = np.array(rows["doc_id"])
        lengths = np.diff(offsets)
        for chunk in iter_chunk_slices(offsets, block_tokens):
            yield _Block(
                doc_ids[chunk],
                lengths[chunk],
                ids[offsets[chunk.start] : offsets[chunk.stop]],
            )


def _write_file(
    blocks: list[_Block], output_dir: str, file_index: int, vocab_size: int
) -> Columns:
    """Write one token file and return the index entries for its blocks."""
    counts = sum(np.bincount(block.ids, minlength=vocab_size) for block in blocks)
    table = FrequencyTable.from_counts(counts)
    index_rows = []
    with task_file(output_dir, ".tok", file_index) as (name, file):
        table_length = file.write(_encode_frame(table.to_bytes()))
        for doc_ids, lengths, ids in blocks:
            header = (
                np.concatenate([[len(doc_ids)], doc_ids, lengths])
                .astype("<i8")
                .tobytes()
            )
            byte_range = file.tell(), file.write(
                _encode_frame(header + table.encode(ids))
            )
            index_rows.append(
                (name, table_length, *byte_range, doc_ids[0], doc_ids[-1], len(ids))
            )
    return list(zip(*index_rows))


def _encode_frame(body: bytes) -> bytes:
    return _FRAME_HEADER.pack(_MAGIC, len(body), zlib.crc32(body)) + body


def _read_frame(reader: RangeReader, name: str, offset: int, length: int) -> bytes:
    frame = reader.read(name, offset, length)
    body = frame[_FRAME_HEADER.size :]
    if _FRAME_HEADER.unpack_from(frame) != (_MAGIC, len(body), zlib.crc32(body)):
        raise CorruptFileError(
            f"The frame at byte {offset} of {name} does not match its checksum"
        )
    return body
