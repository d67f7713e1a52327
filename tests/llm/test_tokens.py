"""Test token ids, packing and token files against the tokenizer's full-text encoding."""

import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer, pre_tokenizers

from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_table_rows,
)
from tidytill.llm import queries
from tidytill.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    split_documents,
    pack,
    consolidate_bins,
)
from tidytill.llm.rans import FrequencyTable
from tidytill.llm.storage import CorruptFileError
from tidytill.llm.texts import Texts
from tidytill.llm.token_files import read_token_files, write_token_files
from tidytill.llm.tokens import TextEncoder, get_tokenizer_path

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(get_tokenizer_path(name)))


def encode_token_bytes(name: str, text: str | None, eos_id: int) -> bytes:
    ids = tokenizer(name).encode(text or "", add_special_tokens=False).ids
    return np.array([*ids, eos_id], "<u4").tobytes()


def assert_contiguous_packing(chunks, capacity: int) -> int:
    """Assert that sequences are contiguous from offset 0 and within capacity; return their count."""
    sequence_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("name", [BYTES, WORDS, "prefixing"])
def test_segmented_encoding_matches_full_text_encoding(spark, tmp_path, name):
    if name == "prefixing":
        prefix_tokenizer = Tokenizer.from_file(str(get_tokenizer_path(BYTES)))
        prefix_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
        prefix_tokenizer.save(name := str(tmp_path / "prefixing.json"))
    rng = random.Random(1)
    fragments = [
        *"aZs1'.,!    \n\n\t\x1c\x85\xa0\u1680\u2003\u3000éΣ\u0301漢",
        "the",
        "<|endoftext|>",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=12)) for _ in range(3000)),
    ]
    encoder = TextEncoder.load(spark, get_tokenizer_path(name), 2)
    ids, offsets = encoder.encode(Texts.of(pa.array(texts)))
    assert [token_ids.tobytes() for token_ids in np.split(ids, offsets[1:-1])] == [
        encode_token_bytes(name, t, 2) for t in texts
    ]


def test_local_search_uses_fewer_bins_than_best_fit():
    lengths = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12
    assert (
        len(pack_best_fit(lengths, 100))
        == 11
        > len(consolidate_bins(pack_best_fit(lengths, 100), lengths, 100))
    )
    lengths = [5, 4, 3, 3, 3, 2]
    assert (
        len(pack_best_fit(lengths, 10)) == 3
        and len(consolidate_bins(pack_best_fit(lengths, 10), lengths, 10)) == 2
    )


@given(st.lists(st.integers(1, 30), max_size=60))
@settings(deadline=None)
def test_local_search_preserves_items_and_never_reduces_sum_of_squared_loads(lengths):
    before = pack_best_fit(lengths, 30)
    after = consolidate_bins(before, lengths, 30)
    bin_loads = [
        np.array([sum(lengths[item] for item in items) for items in bins])
        for bins in (before, after)
    ]
    assert sorted(item for items in after for item in items) == list(
        range(len(lengths))
    )
    assert (bin_loads[1] <= 30).all() and (bin_loads[1] ** 2).sum() >= (
        bin_loads[0] ** 2
    ).sum()


def test_packing_preserves_tokens_of_edge_case_long_and_duplicate_documents(spark):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, "a " * 63, "a " * 64, make_random_text(1, 20_000)])
    )
    rows += [(100 + n, make_random_text(n, 1 + n % 30)) for n in range(200)] + [rows[3]]
    encoder = TextEncoder.load(spark, get_tokenizer_path(WORDS), 0)
    packed_df = pack(
        split_documents(documents(spark, [*rows, (None, "x")]), encoder, 64),
        64,
        group_size=300,
    )
    chunks = packed_df.collect()
    assert_contiguous_packing(chunks, 64)
    assert sorted(row[:5] for row in chunks) == sorted(
        (
            doc_id,
            start // 256,
            start // 4,
            len(ids[start : start + 256]) // 4,
            ids[start : start + 256],
        )
        for doc_id, ids in (
            (doc_id, encode_token_bytes(WORDS, text, 0)) for doc_id, text in rows
        )
        for start in range(0, len(ids), 256)
    )
    expected = defaultdict(bytes)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        expected[chunk.sequence_id] += chunk.ids
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == expected
    )


def test_packing_is_partition_independent_and_rejects_oversized_chunks(spark):
    schema = "doc_id long, length long, offset string, row string"
    chunks_df = make_df(
        spark, [(n, 1 + n % 7, "old", "kept") for n in range(90)], schema
    )
    assert sorted(pack(chunks_df, 10).collect()) == sorted(
        pack(chunks_df.repartition(5), 10).collect()
    )
    assert pack(chunks_df.limit(0), 10).collect() == []
    with pytest.raises(ValueError, match="12 pieces have no length"):
        pack(chunks_df, 6)


def test_packing_query_is_near_optimal(spark, medium_tables):
    chunks = queries.packed_sequences(spark, medium_tables).collect()
    assert (
        assert_contiguous_packing(chunks, 2048)
        <= math.ceil(sum(c.length for c in chunks) / 2048) + 1
    )
    assert len({chunk.doc_id for chunk in chunks}) == len(
        read_table_rows(medium_tables, "documents")
    )


@pytest.mark.parametrize(
    ("count", "kinds"), [(0, 5), (1, 1), (700, 1), (5000, 3), (1_200_001, 70_000)]
)
def test_rans_decodes_full_and_partial_ranges_and_compresses_near_entropy(count, kinds):
    ids = (np.random.default_rng(1).zipf(1.3, count) % kinds).astype(np.uint32)
    counts = np.bincount(ids, minlength=kinds)
    encoded = FrequencyTable.from_counts(counts).encode(ids)
    table = FrequencyTable.from_bytes(FrequencyTable.from_counts(counts).to_bytes())
    assert np.array_equal(table.decode(encoded), ids)
    assert np.array_equal(
        table.decode(encoded, count // 2, count * 9 // 10),
        ids[count // 2 : count * 9 // 10],
    )
    assert len(encoded) < 1.04 * -np.log2(counts[ids] / max(count, 1)).sum() / 8 + 250


def test_rans_detects_corrupt_data_and_mismatched_frequency_table():
    ids = np.arange(3000, dtype=np.uint32) % 50
    table = FrequencyTable.from_counts(np.bincount(ids, minlength=51))
    corrupted = bytearray(table.encode(ids))
    corrupted[len(corrupted) // 2] ^= 0x80
    with pytest.raises(CorruptFileError):
        table.decode(bytes(corrupted))
    with pytest.raises(CorruptFileError, match="another frequency table"):
        FrequencyTable.from_counts(np.ones(51, int)).decode(table.encode(ids))
    with pytest.raises(ValueError, match="missing"):
        table.encode(np.array([50]))


def test_token_files_round_trip_edge_case_long_and_duplicate_documents_in_order(
    spark, tmp_path
):
    rows = [(7 * n % 300 - 50, make_random_text(n, n % 40)) for n in range(300)]
    rows += [
        (1000 + n, text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, make_random_text(1, 30_000)])
    ] + rows[5:7]
    output_dir = tmp_path / "token files"
    encoder = TextEncoder.load(spark, get_tokenizer_path(BYTES), 2)
    docs_df = documents(spark, [*rows, (None, "x")]).repartition(3)
    write_token_files(
        docs_df, str(output_dir), encoder, block_tokens=500, file_tokens=3000
    )

    encoded = [
        (doc_id, encode_token_bytes(BYTES, text, 2))
        for doc_id, text in sorted(rows, key=lambda r: r[0])
    ]
    starts = accumulate((len(ids) // 4 for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids) // 4, ids)
        for (doc_id, ids), start in zip(encoded, starts)
    ]
    assert sorted(read_token_files(spark, str(output_dir)).collect()) == expected

    files = sorted((output_dir / "data").glob("*.tok"))
    files[-1].write_bytes(files[-1].read_bytes()[:-4] + b"made")
    range_rows = read_token_files(spark, str(output_dir), (-3, 44)).collect()
    assert len(files) > 3 and sorted(range_rows) == [
        row for row in expected if -3 <= row[0] <= 44
    ]
    with pytest.raises(PythonException, match="CorruptFileError"):
        read_token_files(spark, str(output_dir)).collect()


def test_token_files_round_trip_empty_input(spark, tmp_path):
    encoder = TextEncoder.load(spark, get_tokenizer_path(BYTES), 2)
    write_token_files(documents(spark, []), str(tmp_path / "tokens"), encoder)
    assert read_token_files(spark, str(tmp_path / "tokens")).isEmpty()


def test_token_query_returns_every_document(spark, small_tables):
    rows = sorted(
        read_table_rows(small_tables, "documents"), key=lambda row: row["doc_id"]
    )
    encoded = [encode_token_bytes(BYTES, row["text"], 2) for row in rows]
    starts = accumulate((len(ids) // 4 for ids in encoded), initial=0)
    assert sorted(queries.token_file_round_trip(spark, small_tables).collect()) == [
        (row["doc_id"], start, len(ids) // 4, zlib.crc32(ids))
        for row, start, ids in zip(rows, starts, encoded)
    ]


def test_packing_distributes_skewed_doc_id_across_groups(spark, either_scale):
    chunks_df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, -1, id) AS doc_id", "id % 50 + 1 length"
    )
    packed_df = pack(chunks_df, 64, group_size=100)
    assert sorted(packed_df.select("doc_id", "length").collect()) == sorted(
        chunks_df.collect()
    )
    group_sizes_df = (
        packed_df.selectExpr("shiftright(sequence_id, 32) AS group")
        .groupBy("group")
        .count()
    )
    assert max(size for _, size in group_sizes_df.collect()) <= 200
    sequence_lengths = {}
    for chunk in packed_df.orderBy("offset").collect():
        assert chunk.offset == sequence_lengths.get(chunk.sequence_id, 0)
        sequence_lengths[chunk.sequence_id] = chunk.offset + chunk.length
    assert max(sequence_lengths.values()) <= 64
