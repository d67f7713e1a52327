"""Batches of texts in a contiguous byte buffer, with 64-bit word and word n-gram hashes."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidytill.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    salted,
)


def make_byte_mask(members: bytes) -> bytes:
    """Build a lookup table for ``Texts.among`` that matches the given bytes."""
    return bytes(byte in members for byte in range(256))


NON_ASCII = bytes(range(0x80, 0x100))
WHITESPACE = make_byte_mask(b" \t\n\v\f\r")

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word hashes for a batch of texts, in order; ``offsets`` marks the text boundaries."""

    hashes: np.ndarray
    offsets: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each n-gram. N-grams never span texts."""
        count = max(len(self.hashes) - n + 1, 0)
        hashes = self.hashes[:count].copy()
        for shift in range(1, n):
            hashes *= GOLDEN_RATIO_64
            hashes += self.hashes[shift : shift + count]
        starts = np.flatnonzero(self.owners[:count] == self.owners[n - 1 :])
        return mix64(hashes[starts]), starts


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 bytes for a batch of texts; ``offsets`` marks the text boundaries."""

    raw: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build a batch from a string or binary column, treating nulls as empty texts."""
        values = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        if not len(values):
            return cls(b"", np.zeros(1, np.int64))
        _, offset_buffer, data = values.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(values) + 1, 8 * values.offset
        )
        return cls(data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> bytes:
        return self.raw[self.offsets[index] : self.offsets[index + 1]]

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.raw, np.uint8)

    @cached_property
    def octets(self) -> np.ndarray:
        """The eight-byte window at each position, as a little-endian uint64."""
        return np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,))

    def strings(self) -> pa.Array:
        return to_binary_array(self.data, self.offsets).view(pa.string())

    def lower(self) -> "Texts":
        return Texts.of(pc.utf8_lower(self.strings()))

    def among(self, table: bytes) -> np.ndarray:
        """Return a mask of the bytes matched by a ``make_byte_mask`` lookup table."""
        return np.frombuffer(self.raw.translate(table), bool)

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the byte positions in each text. ``positions`` must be ascending."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the text index for each byte position. ``positions`` must be ascending."""
        return np.repeat(np.arange(len(self)), self.count(positions))

    def after(self, mask: np.ndarray) -> np.ndarray:
        """Flag each byte that directly follows a byte in ``mask`` within the same text."""
        shifted = np.concatenate([[False], mask])
        shifted[self.offsets] = False
        return shifted[:-1]

    def before(self, mask: np.ndarray) -> np.ndarray:
        """Flag each byte that directly precedes a byte in ``mask`` within the same text."""
        shifted = np.concatenate([mask, [False]])
        shifted[self.offsets] = False
        return shifted[1:]

    def runs(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of the runs in ``mask``, split at text boundaries."""
        starts = np.flatnonzero(mask & ~self.after(mask))
        return starts, np.flatnonzero(mask & ~self.before(mask)) + 1

    def take(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the given byte spans as a binary array."""
        lengths = ends - starts
        return to_binary_array(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the full contents of each span in eight-byte blocks."""
        lengths = ends - starts
        hashes = salted(self._block_hashes(starts, lengths), lengths)
        long_spans = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_spans] - 1) >> 3
        offsets = concat_ranges(1, tail_counts) << 3
        tail_hashes = self._block_hashes(
            np.repeat(starts[long_spans], tail_counts) + offsets,
            np.repeat(lengths[long_spans], tail_counts) - offsets,
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(salted(tail_hashes, offsets)), lengths_to_offsets(tail_counts)[:-1]
        )
        return mix64(hashes)

    def words(self, mask: np.ndarray | None = None) -> Words:
        """Hash each run in ``mask`` as a word. By default, split on ASCII whitespace."""
        starts, ends = self.runs(~self.among(WHITESPACE) if mask is None else mask)
        return Words(self.hash(starts, ends), np.searchsorted(starts, self.offsets))

    def _block_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return mix64(self.octets[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip"))


class WordCache:
    """Memoizes an expensive per-word function, adding entries until it reaches ``max_bytes``.

    Lookups use binary search on the word hashes, then compare bytes to rule out collisions.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 28 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._words = pa.array([b""])
        self._values = compute([""])
        # A max-hash sentinel keeps searches in bounds. Each hash is paired with its word index.
        self._hashes = _LOW_BYTE_MASKS[-1:]
        self._numbers = np.zeros(1, np.int32)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing each distinct uncached word once."""
        encoded = words.dictionary_encode()
        unique_words = Texts.of(encoded.dictionary)
        hashes = unique_words.hash(unique_words.offsets[:-1], unique_words.offsets[1:])
        order = np.argsort(hashes)
        hashes = hashes[order]
        unique_words = encoded.dictionary.take(order)

        slots = np.searchsorted(self._hashes, hashes)
        indices = self._numbers[slots]
        is_hit = pc.equal(self._words.take(indices), unique_words).to_numpy(
            zero_copy_only=False
        )
        misses = unique_words.filter(~is_hit)
        batches = (
            misses[n : n + 2048].to_numpy(zero_copy_only=False)
            for n in range(0, len(misses), 2048)
        )
        computed = [
            self._compute([word.decode(errors="replace") for word in batch])
            for batch in batches
        ]
        values = pa.concat_arrays([self._values.take(indices[is_hit]), *computed])

        if computed and self._words.nbytes + self._values.nbytes < self._max_bytes:
            new_indices = np.arange(len(misses)) + len(self._words)
            self._hashes = np.insert(self._hashes, slots[~is_hit], hashes[~is_hit])
            self._numbers = np.insert(self._numbers, slots[~is_hit], new_indices)
            self._words = pa.concat_arrays([self._words, misses])
            self._values = pa.concat_arrays([self._values, *computed])
            # Arrow's memory pool would retain the old buffers, which are too small to reuse.
            pa.default_memory_pool().release_unused()
        value_indices = np.empty(len(order), np.int32)
        value_indices[np.concatenate([order[is_hit], order[~is_hit]])] = np.arange(
            len(order)
        )
        return values.take(value_indices[encoded.indices.to_numpy()])
