"""Depth-limited suffix arrays and longest previous factor (LPF) computation.

See Crochemore and Ilie, "Computing Longest Previous Factor in linear time and applications" (2008):
a suffix's longest earlier match is with the nearest suffix on either side of it in the suffix array
that starts at a smaller position.
"""

import numpy as np

from tidytill.llm.arrays import distinct, concat_ranges, find_run_offsets
from tidytill.llm.texts import Texts


def build_suffix_array(
    texts: Texts, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes. None may be shorter.

    Returns the sorted indices into ``starts`` and the longest common prefix (LCP) array, which
    holds the number of leading bytes each suffix shares with its predecessor.
    """
    prefixes = np.ndarray(
        len(texts.raw) - depth + 1, f"S{depth}", texts.raw, strides=(1,)
    )
    sort_keys = texts.octets[starts].byteswap() >> np.uint64(8 * max(8 - depth, 0))
    order = np.argsort(sort_keys)
    lcp = _common_prefix_lengths(prefixes[starts[order]])

    # The first eight bytes determine most of the order. Fully sort only ties that differ later.
    run_offsets = find_run_offsets(sort_keys[order])
    late_mismatches = np.flatnonzero((8 <= lcp) & (lcp < depth))
    unsorted_runs = distinct(np.searchsorted(run_offsets, late_mismatches, "right") - 1)
    indices = concat_ranges(
        run_offsets[unsorted_runs], np.diff(run_offsets)[unsorted_runs]
    )
    order[indices] = order[indices][
        np.argsort(prefixes[starts[order[indices]]], kind="stable")
    ]
    within_run = lcp[indices] >= 8
    lcp[indices[within_run]] = _common_prefix_lengths(prefixes[starts[order[indices]]])[
        within_run
    ]
    return order, lcp


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> np.ndarray:
    """Return each suffix's longest match length at an earlier position, in suffix array order.

    Matches shorter than ``min_length`` are reported as 0.
    """
    previous = _match_with_previous_smaller(positions, lcp, min_length)
    following = _match_with_previous_smaller(
        positions[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    return np.maximum(previous, following[::-1])


def _common_prefix_lengths(prefixes: np.ndarray) -> np.ndarray:
    rows = prefixes.view(np.uint8).reshape(len(prefixes), prefixes.itemsize)
    mismatches = np.ones((len(rows), prefixes.itemsize + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def _match_with_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> np.ndarray:
    """Return the minimum LCP back to each previous smaller position, using pointer jumping."""
    pointers = np.arange(len(positions)) - 1
    match_lengths = lcp.copy()
    active = np.flatnonzero(match_lengths >= min_length)
    while len(active := active[positions[pointers[active]] >= positions[active]]):
        skipped = pointers[active]
        match_lengths[active] = np.minimum(
            match_lengths[active], match_lengths[skipped]
        )
        pointers[active] = pointers[skipped]
        active = active[match_lengths[active] >= min_length]
    return match_lengths * (match_lengths >= min_length)
