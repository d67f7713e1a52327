"""Greedy string tiling: cover a pattern with the longest non-overlapping matches.

See Wise, "String Similarity via Greedy String Tiling and Running Karp-Rabin Matching" (1993).
Tiles can appear in any order, so a passage with reordered sentences is still covered.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby

# Sentinel token that never matches; marks an omitted span of text.
GAP = 0

_BASE, _MODULUS = 1_000_003, (1 << 61) - 1


def find_greedy_tiles(
    pattern: Sequence[int], text: Sequence[int], min_length: int
) -> list[tuple[int, int, int]]:
    """Return ``(pattern_start, text_start, length)`` for each tile, longest first.

    Ties are broken by the earliest position in the pattern, then in the text.
    """
    pattern, text, tiles = list(pattern), list(text), []
    width = min(len(pattern), len(text))
    while width >= min_length:
        queue = [
            (-length, p, t)
            for p, t, length in _find_maximal_matches(pattern, text, width)
        ]
        heapq.heapify(queue)
        while queue:
            neg_length, p, t = heapq.heappop(queue)
            spans = list(
                _find_uncovered_spans(
                    pattern[p : p - neg_length], text[t : t - neg_length]
                )
            )
            for offset, length in spans:
                if length == -neg_length:
                    pattern[p : p + length] = text[t : t + length] = [GAP] * length
                    tiles.append((p, t, length))
                elif length >= width:
                    heapq.heappush(queue, (-length, p + offset, t + offset))
        num_uncovered = len(pattern) - pattern.count(GAP)
        width = min(max(width // 2, min_length), width - 1, num_uncovered)
    return tiles


def _rolling_hashes(tokens: list[int], width: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and Karp-Rabin hash of each window without gaps or tiled tokens."""
    base_power = pow(_BASE, width, _MODULUS)
    window_hash = 0
    run_length = 0
    for index, token in enumerate(tokens):
        if token == GAP:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing = tokens[index - width] * base_power if run_length > width else 0
        window_hash = (window_hash * _BASE + token - outgoing) % _MODULUS
        if run_length >= width:
            yield index - width + 1, window_hash


def _find_maximal_matches(
    pattern: list[int], text: list[int], width: int
) -> Iterator[tuple[int, int, int]]:
    starts_by_hash = defaultdict(list)
    for p, window_hash in _rolling_hashes(pattern, width):
        starts_by_hash[window_hash].append(p)
    for t, window_hash in _rolling_hashes(text, width) if starts_by_hash else ():
        for p in starts_by_hash.get(window_hash, ()):
            if p and t and pattern[p - 1] == text[t - 1] != GAP:
                continue
            length = 0
            max_length = min(len(pattern) - p, len(text) - t)
            while (
                length < max_length and pattern[p + length] == text[t + length] != GAP
            ):
                length += 1
            if length >= width:
                yield p, t, length


def _find_uncovered_spans(
    left: list[int], right: list[int]
) -> Iterator[tuple[int, int]]:
    """Yield the start and length of each span of a match that is untiled in both sequences."""
    start = 0
    for is_uncovered, run in groupby(GAP not in pair for pair in zip(left, right)):
        length = len(list(run))
        if is_uncovered:
            yield start, length
        start += length
