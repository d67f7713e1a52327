"""Detect and mask credentials using regex patterns and formats learned from examples.

One automaton per kind is inferred from labelled credentials. Every sufficiently long token is a
candidate, and is flagged as a secret if it is much more likely under a learned format than under a
background model of the corpus. This detects keys that have no identifying name or prefix.
"""

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.llm.automata import Automaton
from tidytill.llm.tasks import Columns, annotate, compute_histogram
from tidytill.llm.texts import Texts, make_byte_mask
from tidytill.operators.sampling import sample_rows
from tidytill.runtime.parallelism import run_concurrently
from tidytill.runtime.workspace import stage

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
LEARNED_KIND = "format"
KINDS = [*PATTERNS, LEARNED_KIND]

_ANY_PATTERN = "|".join(pattern for pattern, _ in PATTERNS.values())
_TOKEN_CHARACTERS = f"{string.ascii_letters}{string.digits}+/_-".encode()
_IS_TOKEN_BYTE = make_byte_mask(_TOKEN_CHARACTERS)
_TOKEN_BYTE_OR_ZERO = bytes(byte * (byte in _TOKEN_CHARACTERS) for byte in range(256))
_SECRET_SCHEMA = """struct<
    kind: string, start: long, end: long, value: string, log_odds: double, match_start: long
>"""

# A detected secret, with the fields of ``_SECRET_SCHEMA``.
Span = tuple[str, int, int, str, float | None, int]


@dataclass(frozen=True)
class Formats:
    """Learned credential formats and a background model of corpus tokens.

    ``ordinary`` holds the background model's character bigram log probabilities. A token of at
    least ``min_length`` characters is a secret if its log odds are at least ``min_log_odds``.
    """

    automata: Mapping[str, Automaton]
    ordinary: np.ndarray
    min_length: int = 16
    min_log_odds: float = 10.0

    @classmethod
    def learn(
        cls,
        credentials: DataFrame,
        docs: DataFrame,
        max_examples: int = 1000,
        max_example_length: int = 256,
    ) -> "Formats":
        """Fit formats on ``credentials`` (``kind``, ``value``) and a background model on ``docs``.

        Each kind is fitted on up to ``max_examples`` distinct values, sampled by hash, of at most
        ``max_example_length`` characters. Rows with a null kind or value are skipped. If there are
        no examples, no formats are learned and detection uses only the regex patterns.
        """
        is_example = F.col("kind").isNotNull() & F.length("value").between(
            1, max_example_length
        )

        def fit_automata() -> dict[str, Automaton]:
            labelled = stage(
                credentials.filter(is_example).select("kind", "value").distinct(),
                "known",
            )
            kinds = [row.kind for row in labelled.select("kind").distinct().collect()]
            return {
                kind: infer_automaton(labelled.filter(F.col("kind") == kind))
                for kind in kinds
            }

        def infer_automaton(examples: DataFrame) -> Automaton:
            sampled_rows = sample_rows(
                examples, "value", max_examples, seed=0
            ).collect()
            return Automaton.infer(row.value for row in sampled_rows)

        automata, bigram_counts = run_concurrently(
            docs.sparkSession,
            fit_automata,
            lambda: compute_histogram(docs, _char_bigrams, 1 << 14),
        )
        smoothed = bigram_counts.reshape(128, 128) + 0.5
        background_log_probs = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        ).ravel()
        return cls(automata, background_log_probs)

    def log_odds(self, tokens: Texts) -> list[float]:
        """Return each ASCII token's log-likelihood ratio of best format to background model."""
        bigram_starts = tokens.offsets[:-1] + np.arange(len(tokens))
        background_scores = np.add.reduceat(
            self.ordinary[_char_bigrams(tokens)], bigram_starts
        ).tolist()
        return [
            max(automaton.log_likelihood(token) for automaton in self.automata.values())
            - background_score
            for token, background_score in zip(
                tokens.strings().to_pylist(), background_scores, strict=True
            )
        ]

    def matches(self, texts: Texts) -> Iterator[tuple[int, int, int, float]]:
        """Yield the text index, byte span and log odds of each token matching a learned format."""
        starts, ends = texts.runs(texts.among(_IS_TOKEN_BYTE))
        meets_min_length = ends - starts >= self.min_length
        starts = starts[meets_min_length]
        ends = ends[meets_min_length]
        scores = self.log_odds(Texts.of(texts.take(starts, ends)))
        candidates = zip(texts.owners(starts), starts, ends, scores, strict=True)
        return (
            candidate for candidate in candidates if candidate[-1] >= self.min_log_odds
        )


def find_secrets(
    docs: DataFrame, formats: Formats | None = None, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and an array of the ``secrets`` found in each row's text.

    Each secret has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``value``
    and, if ``formats`` is given, its ``log_odds``. Secrets are sorted by start, then by kind in
    ``PATTERNS`` order. Secrets of kind "format" are omitted if a regex match already covers them.
    The full match spans ``match_start`` to ``end`` and, for an assignment, includes the name.

    Null or empty text has no secrets, and long texts are scanned without truncation. Duplicate
    rows and rows with a null id each produce a result, and empty input returns no rows. A ``keep``
    column named ``secrets`` is overwritten.
    """
    return annotate(
        docs,
        lambda texts: [_scan(texts, formats)],
        f"secrets array<{_SECRET_SCHEMA}>",
        keep,
    )


def extract_pattern_credentials(docs: DataFrame) -> DataFrame:
    """Return the ``kind`` and ``value`` of each regex match, for use as training examples."""
    return (
        find_secrets(docs, keep=()).select(F.inline("secrets")).select("kind", "value")
    )


def mask_secrets(
    docs: DataFrame,
    formats: Formats | None = None,
    mask: str = "[SECRET]",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns and the ``masked`` text, which is null if no secret is found.

    Overlapping secrets share a single mask. Edge cases are handled as in ``find_secrets``.
    """

    def mask_batch(texts: Texts) -> Columns:
        findings = enumerate(_scan(texts, formats))
        return [
            [
                _mask_spans(_decoded(texts[i]), spans, mask) if spans else None
                for i, spans in findings
            ]
        ]

    return annotate(docs, mask_batch, "masked string", keep)


def _decoded(raw: bytes) -> str:
    return raw.decode(errors="replace")


def _char_bigrams(texts: Texts) -> np.ndarray:
    """Return character bigram codes, using 0 for non-token bytes and text boundaries."""
    symbols = np.frombuffer(texts.raw.translate(_TOKEN_BYTE_OR_ZERO), np.uint8)
    symbols = np.insert(symbols, texts.offsets, 0).astype(np.int16)
    return symbols[:-1] << 7 | symbols[1:]


def _find_pattern_spans(text: str, formats: Formats | None) -> list[Span]:
    matches = [
        (kind, match)
        for kind, (pattern, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.lastindex]) >= min_length
    ]
    values = [match[match.lastindex] for _, match in matches]
    tokens = Texts.of(pa.array(values, pa.string()))
    scores = formats.log_odds(tokens) if formats else [None] * len(matches)
    return [
        (kind, *match.span(match.lastindex), value, score, match.start())
        for (kind, match), value, score in zip(matches, values, scores, strict=True)
    ]


def _scan(texts: Texts, formats: Formats | None) -> list[list[Span]]:
    formats = formats if formats and formats.automata else None
    prefilter_hits = enumerate(
        pc.match_substring_regex(texts.strings(), _ANY_PATTERN).to_pylist()
    )
    findings = [
        _find_pattern_spans(_decoded(texts[i]), formats) if hit else []
        for i, hit in prefilter_hits
    ]
    byte_offset = char_offset = 0
    for text_index, start, end, score in formats.matches(texts) if formats else ():
        if byte_offset <= texts.offsets[text_index]:
            byte_offset = texts.offsets[text_index]
            char_offset = 0
        byte_offset, char_offset = start, char_offset + len(
            _decoded(texts.raw[byte_offset:start])
        )
        token = texts.raw[start:end].decode()
        findings[text_index].append(
            (
                LEARNED_KIND,
                char_offset,
                char_offset + len(token),
                token,
                score,
                char_offset,
            )
        )
    return [_sort_spans(spans) if spans else spans for spans in findings]


def _sort_spans(spans: list[Span]) -> list[Span]:
    sorted_spans, max_end = [], 0
    for span in sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]))):
        kind, _, end, *_ = span
        if kind != LEARNED_KIND or end > max_end:
            sorted_spans.append(span)
        max_end = max(max_end, end)
    return sorted_spans


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, max_end = [], 0
    for _, start, end, *_ in spans:
        if start >= max_end:
            parts += text[max_end:start], mask
        max_end = max(max_end, end)
    return "".join(parts) + text[max_end:]
