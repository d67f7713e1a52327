"""Normalize leetspeak, inserted separators and repeated characters with a noisy channel model.

Each suspicious token is expanded into a lattice of candidate decodings. Viterbi search selects the
candidate that maximizes the product of its probability under a character language model and the
probability that the channel turns it into the observed token.
"""

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidytill.llm.arrays import to_binary_array
from tidytill.llm.tasks import annotate, compute_histogram
from tidytill.llm.texts import NON_ASCII, Texts, WordCache, make_byte_mask

# Leetspeak substitutions: the letters that each digit or punctuation character can represent.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "gb",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "il",
    "|": "li",
    "+": "t",
    "*": "aeiou",
}
# Characters that may be inserted between the letters of a word.
SEPARATORS = " .-_*~/"
LETTERS = string.ascii_lowercase.encode() + NON_ASCII
DEOBFUSCATION_CHUNK_BYTES = 2 << 20

# Channel log probabilities: a lookalike substitution, a doubled letter, a longer repetition, a
# separator inside a word, and an unmarked word boundary in a fully letter-spaced token.
_DISGUISED, _DOUBLED, _STRETCHED = map(math.log, (0.02, 0.001, 0.05))
_STRAY_SPACER, _UNMARKED_END = map(math.log, (0.1, 0.02))

# Model alphabet: 0 for word boundaries, 1-26 for a-z, 27 for digits, 28-31 for all other letters.
_ORDER, _BITS = 4, 5
_SYMBOLS = bytearray(256)
_SYMBOLS[ord("a") : ord("z") + 1] = range(1, 27)
_SYMBOLS[ord("0") : ord("9") + 1] = [27] * 10
_SYMBOLS[0x80:0xC0] = [28, 29, 30, 31] * 16
_DIGIT, _SIGN = map(math.log, (0.1, 0.005))
_LEAD_BYTES = bytes(range(0xC0, 0x100))
_HISTORY_MASK = (1 << _BITS * (_ORDER - 1)) - 1

_IS_LETTER = make_byte_mask(LETTERS)
_IS_LOOKALIKE = make_byte_mask("".join(LOOKALIKES).encode())
_IS_SEPARATOR = np.frombuffer(make_byte_mask(SEPARATORS.encode()), bool)

# A candidate decoding of a run of identical characters: (text, symbols, log probability).
LatticeArc = tuple[str, bytes, float]


@dataclass(frozen=True)
class CharacterModel:
    """Character 4-gram language model of log probabilities, with context limited to one word."""

    log_probabilities: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, backoff: float = 8.0) -> "CharacterModel":
        """Fit on all texts, smoothing with ``backoff`` pseudocounts from the next lower order."""
        counts = compute_histogram(docs, _ngram_indices, 1 << _BITS * _ORDER).astype(
            float
        )
        counts[0] = 0
        counts = counts.reshape((1 << _BITS,) * _ORDER)
        probabilities = np.array(1 / (1 << _BITS))
        for num_dropped in reversed(range(_ORDER)):
            ngram_counts = counts.sum(axis=tuple(range(num_dropped)))
            probabilities = (ngram_counts + backoff * probabilities) / (
                ngram_counts.sum(-1)[..., None] + backoff
            )
        log_probabilities = np.log(probabilities, dtype=np.float32).ravel()
        # Consecutive word boundaries add no cost, so the width of a gap does not affect the score.
        log_probabilities[0] = 0
        return cls(log_probabilities)

    def __reduce__(self):
        return CharacterModel, (self.log_probabilities,)

    def decode(self, token: str) -> str:
        """Return the most likely decoding of a lowercase token, or the token if it has no letters."""
        if not any(map(str.isalpha, token)):
            return token
        log_probs = memoryview(self.log_probabilities)
        fillers = [sep for sep in SEPARATORS if 3 * token.count(sep) > len(token) > 4]
        paths = {0: (0.0, None)}
        for character, run in groupby(f"{token}\n"):
            next_paths = {}
            for text, symbols, channel_score in _build_lattice_arcs(
                character, len(list(run)), character in fillers
            ):
                for history, (score, backpointer) in paths.items():
                    score += channel_score
                    for symbol in symbols:
                        ngram_index = history << _BITS | symbol
                        score += log_probs[ngram_index]
                        history = ngram_index & _HISTORY_MASK if symbol else 0
                    if history not in next_paths or score > next_paths[history][0]:
                        next_paths[history] = score, (backpointer, text)
            paths = next_paths
        texts, backpointer = [], paths[0][1]
        while backpointer:
            backpointer, text = backpointer
            texts.append(text)
        return "".join(reversed(texts[1:]))

    def restore(self, texts: Texts) -> Texts:
        """Lowercase the texts and replace each suspicious token with its most likely decoding."""
        texts = texts.lower()
        starts, ends = _find_suspicious_tokens(texts)
        bounds = np.sort(np.concatenate([starts, ends, texts.offsets]))
        segments = to_binary_array(texts.data, bounds)
        suspicious_indices = np.searchsorted(bounds, starts, "right") - 1
        take_indices = np.arange(len(segments))
        take_indices[suspicious_indices] = len(segments) + np.arange(
            len(suspicious_indices)
        )
        decoded = self._decoded(segments.take(suspicious_indices))
        restored = Texts.of(pa.concat_arrays([segments, decoded]).take(take_indices))
        return Texts(
            restored.raw, restored.offsets[np.searchsorted(bounds, texts.offsets)]
        )

    @cached_property
    def _decoded(self) -> WordCache:
        return WordCache(
            lambda tokens: pa.array(map(self.decode, tokens), pa.binary()), 8 << 20
        )


def deobfuscate_texts(
    docs: DataFrame, model: CharacterModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the full ``restored`` text, treating null text as empty."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return annotate(
        docs,
        lambda texts: [broadcast_model.value.restore(texts).strings()],
        "restored string",
        keep,
        DEOBFUSCATION_CHUNK_BYTES,
    )


def _ngram_indices(texts: Texts) -> np.ndarray:
    lowered = texts.lower()
    delimited = np.insert(lowered.data, lowered.offsets[1:], 0).tobytes()
    symbols = np.frombuffer(
        bytes(_ORDER) + delimited.translate(_SYMBOLS, _LEAD_BYTES), np.uint8
    )
    indices = symbols[_ORDER:].astype(np.int32)
    in_word = True
    for lag in range(1, _ORDER):
        prev_symbols = symbols[_ORDER - lag : -lag] * in_word
        indices |= prev_symbols.astype(np.int32) << _BITS * lag
        in_word = prev_symbols > 0
    return indices


@lru_cache(maxsize=4096)
def _build_lattice_arcs(
    character: str, times: int, is_filler: bool
) -> list[LatticeArc]:
    """Build the arcs for a character run. ``is_filler`` marks a letter-spaced token's separator."""
    # Digits share one model symbol and punctuation another, so score the specific character here.
    literal_score = (
        _DIGIT * times
        if character in string.digits
        else _SIGN * (character in LOOKALIKES)
    )
    candidates = [(character * times, literal_score)]
    repeat_score = _DOUBLED if times == 2 else _STRETCHED
    for count in range(1, min(times, 2) + 1):
        score = repeat_score * (count < times)
        if character.isalpha() and count < times:
            candidates.append((character * count, score))
        candidates += [
            (letter * count, score + _DISGUISED)
            for letter in LOOKALIKES.get(character, "")
        ]
    if is_filler and times == 1:
        candidates = [(character, _UNMARKED_END), ("", 0.0)]
    elif character in SEPARATORS:
        candidates.append(("", _STRAY_SPACER))
    return [
        (text, text.encode().translate(_SYMBOLS, _LEAD_BYTES), score)
        for text, score in candidates
    ]


def _find_suspicious_tokens(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Find spans with a repeated letter, a lookalike next to a letter, or possible separators."""
    data = texts.data
    letters = texts.among(_IS_LETTER)
    lookalikes = texts.among(_IS_LOOKALIKE)
    starts, ends = texts.runs(letters | lookalikes)

    byte_flags = lookalikes & (
        texts.before(letters) | (texts.after(letters) & (data != ord("!")))
    )
    byte_flags[:-1] |= letters[:-1] & (data[:-1] == data[1:])
    byte_flags[:-3] |= (
        (data[:-3] >= 0xC0) & (data[:-3] == data[2:-1]) & (data[1:-2] == data[3:])
    )
    is_suspicious = np.zeros(len(starts), bool)
    is_suspicious[np.searchsorted(ends, np.flatnonzero(byte_flags), "right")] = True

    # A gap of up to three separators may be inside a word. Gaps that contain a space only qualify
    # between single characters.
    is_single_char = ends - starts == 1 + (data[starts] >= 0xC0)
    left, right = ends[:-1], starts[1:] - 1
    gaps = data[left], data[(left + right) >> 1], data[right]
    has_space = np.logical_or.reduce([gap == ord(" ") for gap in gaps])
    in_word = np.zeros(len(starts) + 1, bool)
    in_word[1:-1] = np.logical_and.reduce(
        [right - left < 3, *map(_IS_SEPARATOR.take, gaps)]
    )
    in_word[1:-1] &= ~has_space | (is_single_char[:-1] & is_single_char[1:])
    in_word[np.searchsorted(starts, texts.offsets)] = False

    is_suspicious |= in_word[:-1] | in_word[1:]
    return starts[is_suspicious & ~in_word[:-1]], ends[is_suspicious & ~in_word[1:]]
