"""Word shingle sets and the MinHash sketches that approximate them."""

from dataclasses import dataclass

import numpy as np

from tidytill.llm.arrays import (
    distinct,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    salted,
)
from tidytill.llm.texts import Texts

SKETCH_SIZE = 128
# Bits of each MinHash value kept in a signature, stored as bit planes of 64-bit words.
SIGNATURE_BITS = 4
PLANE_WORDS = SKETCH_SIZE // 64

_EMPTY_BIN = np.iinfo(np.uint32).max
# Fixed pseudorandom probe order for each sketch bin, used to fill it when it is empty.
_DENSIFICATION_ORDER = (
    mix64(np.arange(SKETCH_SIZE**2, dtype=np.uint64))
    .reshape(SKETCH_SIZE, -1)
    .argsort(axis=0)
)


@dataclass(frozen=True)
class ShingleSets:
    """A batch of sorted sets of 64-bit shingle hashes, stored as a flat array with offsets."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Texts, shingle_words: int) -> "ShingleSets":
        """Build the set of lowercase word n-grams for each text.

        A non-blank text with fewer than ``shingle_words`` words becomes a single shingle.
        """
        words = texts.lower().words()
        shingles, starts = words.ngrams(shingle_words)
        sets = np.split(shingles, np.searchsorted(starts, words.offsets[1:-1]))
        for i in np.flatnonzero((0 < words.counts) & (words.counts < shingle_words)):
            word_hashes = words.hashes[words.offsets[i] : words.offsets[i + 1]]
            sets[i] = mix64(salted(word_hashes, np.arange(len(word_hashes)))).sum(
                keepdims=True
            )
        sets = [distinct(members) for members in sets]
        return cls(
            np.concatenate(sets), lengths_to_offsets([len(members) for members in sets])
        )

    def __getitem__(self, index: slice) -> "ShingleSets":
        offsets = self.offsets[index.start : index.stop + 1]
        return ShingleSets(self.hashes[offsets[0] : offsets[-1]], offsets - offsets[0])

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def digests(self) -> list[np.ndarray]:
        """Return two 64-bit hash sums per set, which together form its fingerprint."""
        prefix_sums = (
            np.cumsum(np.append(np.uint64(0), h))
            for h in (self.hashes, mix64(self.hashes))
        )
        return [np.diff(sums[self.offsets]).view(np.int64) for sums in prefix_sums]

    def sketches(self) -> np.ndarray:
        """Return a MinHash sketch per set. The share of equal bins estimates Jaccard similarity.

        Uses one-permutation hashing, with empty bins filled as in Shrivastava, "Optimal
        Densification for Fast and Accurate Minwise Hashing" (2017).
        """
        row_offsets = np.repeat(np.arange(len(self.sizes)) * SKETCH_SIZE, self.sizes)
        min_hashes = np.full(len(self.sizes) * SKETCH_SIZE, _EMPTY_BIN, np.uint32)
        bins = (self.hashes & np.uint64(SKETCH_SIZE - 1)).view(np.int64)
        np.minimum.at(
            min_hashes,
            row_offsets + bins,
            (self.hashes >> np.uint64(33)).astype(np.uint32),
        )
        densified = min_hashes.copy()
        empty_indices = np.flatnonzero(
            (min_hashes == _EMPTY_BIN) & np.repeat(self.sizes > 0, SKETCH_SIZE)
        )
        for probe_bins in _DENSIFICATION_ORDER:
            if not len(empty_indices):
                break
            empty_bins = empty_indices % SKETCH_SIZE
            densified[empty_indices] = min_hashes[
                empty_indices - empty_bins + probe_bins[empty_bins]
            ]
            empty_indices = empty_indices[densified[empty_indices] == _EMPTY_BIN]
        return densified.reshape(-1, SKETCH_SIZE)

    def similarities(self, left: slice, right: slice) -> np.ndarray:
        """Return the exact pairwise Jaccard similarities of the sets in ``left`` and ``right``.

        Entries that compare a set with itself are not meaningful.
        """
        order = np.argsort(self.hashes, kind="stable")
        set_ids = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]
        sorted_hashes = self.hashes[order]
        run_starts = np.flatnonzero(
            np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
        )
        counts = np.diff(run_starts, append=len(sorted_hashes))
        run_starts = run_starts[counts > 1]
        counts = counts[counts > 1]

        # Intersection sizes are products of the set-shingle incidence matrix, built in chunks.
        intersections = np.zeros((len(self.sizes[left]), len(self.sizes[right])))
        chunk_size = max((1 << 22) // len(self.sizes), 1)
        for start in range(0, len(run_starts), chunk_size):
            chunk_counts = counts[start : start + chunk_size]
            incidence = np.zeros((len(self.sizes), len(chunk_counts)), np.float32)
            rows = set_ids[
                concat_ranges(run_starts[start : start + chunk_size], chunk_counts)
            ]
            incidence[rows, np.repeat(np.arange(len(chunk_counts)), chunk_counts)] = 1
            intersections += incidence[left] @ incidence[right].T
        return intersections / (
            self.sizes[left, None] + self.sizes[right] - intersections
        )


def compute_signatures(sketches: np.ndarray) -> np.ndarray:
    """Pack each sketch's low bits into ``SIGNATURE_BITS`` bit planes of ``PLANE_WORDS`` words."""
    shifts = np.arange(SIGNATURE_BITS, dtype=np.uint8)[:, None]
    planes = sketches.astype(np.uint8)[:, None, :] >> shifts
    return np.packbits(planes & 1, axis=2).view(np.int64).reshape(len(sketches), -1)


def signature_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the differing bins between corresponding signatures, stored one per column."""
    planes = (left ^ right).view(np.uint64).reshape(SIGNATURE_BITS, PLANE_WORDS, -1)
    return np.bitwise_count(np.bitwise_or.reduce(planes)).sum(axis=0)
