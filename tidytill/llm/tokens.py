"""Encode texts as token ids using a Hugging Face ``tokenizers`` file.

Most tokenizers never merge a word with the whitespace or punctuation that follows it. For those,
texts are split at these boundaries and each worker caches the encoding of each distinct segment,
producing the same ids several times faster. Other tokenizers are given unsplit texts.
"""

import os
import string
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tidytill.llm.arrays import to_binary_array
from tidytill.llm.texts import Texts, WordCache, make_byte_mask

# Token ids are serialized to binary values with this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")
ENCODING_CHUNK_BYTES = 2 << 20

_SEPARATORS = make_byte_mask(b" \n")
_PUNCTUATION = make_byte_mask(b".,")
_LETTERS = make_byte_mask(string.ascii_letters.encode())
_ASCII_BLANKS = make_byte_mask(bytes(range(0x21)))
# UTF-8 lead bytes of all three-byte whitespace characters; two-byte ones start with 0xC2.
_UNICODE_SPACE_LEAD_BYTES = make_byte_mask(b"\xe1\xe2\xe3")
_PROBE_TEXT = "It's a test, e.g.  of  cuts...\n\nNo.1, café \u00a0 au lait.\n In the end of the U.S.,"


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class TextEncoder:
    """A broadcast tokenizer for use in Spark tasks. Appends ``end_id`` to every text."""

    definition: Broadcast
    end_id: int
    id_count: int

    @classmethod
    def load(cls, spark: SparkSession, path: str | Path, end_id: int) -> "TextEncoder":
        """Read a tokenizer file on the driver and broadcast it to the executors."""
        definition = Path(path).read_text(encoding="utf-8")
        vocab_size = (
            max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
        )
        return cls(spark.sparkContext.broadcast(definition), end_id, vocab_size)

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets of the text boundaries."""
        ids, offsets = _get_encoder(self.definition.value)(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingEncoder:
    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        probes = [_PROBE_TEXT, *(f"a {token.content} b." for token in added_tokens)]
        self._may_cut = True
        split_ids, _ = self(Texts.of(pa.array(probes)))
        self._may_cut = split_ids.tolist() == self._encode(probes).flatten().to_pylist()

    def __call__(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        is_boundary = np.zeros(len(texts.raw) + 1, bool)
        if self._may_cut:
            is_boundary[:-1] = _find_word_ends(texts)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids = self._cache(to_binary_array(texts.data, boundaries))
        offsets = ids.offsets.to_numpy()[np.searchsorted(boundaries, texts.offsets)]
        return ids.flatten().to_numpy().astype(
            TOKEN_ID_DTYPE, copy=False
        ), offsets.astype(np.int64)

    def _encode(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    return _CachingEncoder(definition)


def _find_word_ends(texts: Texts) -> np.ndarray:
    """Flag separators after definite non-whitespace, and periods or commas after ASCII letters."""
    is_penultimate = (texts.data == 0xC2) | texts.after(
        texts.among(_UNICODE_SPACE_LEAD_BYTES)
    )
    maybe_whitespace = texts.among(_ASCII_BLANKS) | texts.after(is_penultimate)
    separator_mask = texts.among(_SEPARATORS) & ~texts.after(maybe_whitespace)
    return separator_mask | (
        texts.among(_PUNCTUATION) & texts.after(texts.among(_LETTERS))
    )
