"""Document quality filtering based on heuristic rules and similarity to a trusted corpus.

Similarity is the log-likelihood ratio of a text's hashed unigrams and bigrams under two multinomial
models, one fitted on a trusted target corpus and one on the raw corpus, as in Xie et al., "Data
Selection for Language Models via Importance Resampling" (2023). The ratio is normalized by n-gram
count and compared with a fixed threshold, so the result is deterministic and independent of length.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.llm.arrays import distinct, find_duplicate_indices, salted
from tidytill.llm.tasks import Columns, annotate, compute_histogram
from tidytill.llm.texts import WHITESPACE, Texts, Words, make_byte_mask
from tidytill.runtime.parallelism import run_concurrently

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

_SYMBOLS = make_byte_mask(b"#*$%&|<>")
_CONTINUATION_BYTES = make_byte_mask(bytes(range(0x80, 0xC0)))
_RULE_METRICS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean"
)


def apply_quality_rules(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns and the following metrics, computed over each row's full text.

    - ``n_words``: words delimited by ASCII whitespace; ``word_chars``: code points in those words.
    - ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once.
    - ``base_failed``: true if there are fewer than 50 words or more than half are repeated.

    Null or empty text has zero counts and fails the rules.
    """
    return annotate(
        docs,
        lambda texts: _compute_rule_metrics(texts, texts.words()),
        _RULE_METRICS_SCHEMA,
        keep,
    )


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, bucket_bits: int = 20, smoothing: float = 4.0
) -> np.ndarray:
    """Compute the target-to-raw log probability ratio per hash bucket over both full corpora.

    Each target bucket gets ``smoothing`` pseudocounts and each raw bucket the same amount scaled by
    corpus size, so rare n-grams are neutral. All ratios are 0 if either corpus has no words.
    """

    def count_ngrams(docs: DataFrame) -> np.ndarray:
        return compute_histogram(
            docs,
            lambda texts: _hash_ngrams(texts.words(), bucket_bits)[0],
            1 << bucket_bits,
        )

    target_counts, raw_counts = run_concurrently(
        raw.sparkSession, lambda: count_ngrams(target), lambda: count_ngrams(raw)
    )
    if not raw_counts.any():
        return np.zeros(len(raw_counts), np.float32)
    expected_counts = raw_counts * (target_counts.sum() / raw_counts.sum())
    return np.log((target_counts + smoothing) / (expected_counts + smoothing)).astype(
        np.float32
    )


def score_quality(
    docs: DataFrame,
    log_ratios: np.ndarray,
    threshold: float = -0.25,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``apply_quality_rules`` columns, a per-n-gram ``log_ratio`` and a ``kept`` flag.

    A document is kept if it passes the rules and its ratio is at least ``threshold``. Rows are
    scored independently on their text, including duplicates and rows without an ID. Null, empty or
    blank text has a ratio of 0 and is not kept. Long texts are not truncated. Empty input returns
    no rows. Output columns overwrite ``keep`` columns of the same name.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)
    bucket_bits = len(log_ratios).bit_length() - 1

    def compute_metrics(texts: Texts) -> Columns:
        words = texts.words()
        buckets, text_indices = _hash_ngrams(words, bucket_bits)
        sums = np.bincount(text_indices, broadcast_ratios.value[buckets], len(texts))
        return *_compute_rule_metrics(texts, words), sums / np.maximum(
            2 * words.counts - 1, 1
        )

    scored = annotate(
        docs, compute_metrics, f"{_RULE_METRICS_SCHEMA}, log_ratio double", keep
    )
    return scored.withColumn(
        "kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold)
    )


def _hash_ngrams(words: Words, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of every unigram and bigram."""
    bigrams, starts = words.ngrams(2)
    buckets = np.concatenate([words.hashes, bigrams]) >> np.uint64(64 - bucket_bits)
    return buckets.view(np.int64), np.concatenate([words.owners, words.owners[starts]])


def _compute_rule_metrics(texts: Texts, words: Words) -> Columns:
    is_whitespace = texts.among(WHITESPACE)
    excluded_counts = texts.count(
        np.flatnonzero(is_whitespace | texts.among(_CONTINUATION_BYTES))
    )
    repeat_counts = _count_repeated_words(words)
    return (
        words.counts,
        np.diff(texts.offsets) - excluded_counts,
        texts.count(np.flatnonzero(texts.among(_SYMBOLS))),
        _count_duplicate_lines(texts, np.flatnonzero(is_whitespace)),
        repeat_counts,
        (words.counts < MIN_WORDS)
        | (100 * repeat_counts > MAX_REPEATED_PERCENT * words.counts),
    )


def _count_duplicate_lines(texts: Texts, whitespace: np.ndarray) -> np.ndarray:
    starts, ends = texts.runs(texts.data != ord("\n"))
    text_indices = texts.owners(starts)
    _, duplicate_indices = find_duplicate_indices(
        salted(texts.hash(starts, ends), text_indices)
    )
    starts = starts[duplicate_indices]
    ends = ends[duplicate_indices]
    has_word = (
        np.searchsorted(whitespace, ends) - np.searchsorted(whitespace, starts)
        < ends - starts
    )
    return np.bincount(text_indices[duplicate_indices[has_word]], minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    trigrams, starts = words.ngrams(3)
    repeat_starts = starts[
        np.concatenate(find_duplicate_indices(salted(trigrams, words.owners[starts])))
    ]
    covered = distinct((repeat_starts[:, None] + np.arange(3)).ravel())
    return np.diff(np.searchsorted(covered, words.offsets))
