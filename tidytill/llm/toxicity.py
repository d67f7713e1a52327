"""Toxicity scoring for deobfuscated documents.

A few words can make a text of any length toxic, so the model is a noisy-OR over cues: word
prefixes that are much more frequent in toxic documents. Each cue independently makes a text toxic
with its own probability, learned from document-level labels by expectation maximisation (EM).
A logistic regression then adjusts for text length, since longer texts have more chance matches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.llm.arrays import to_list_array, find_duplicate_indices, salted
from tidytill.llm.deobfuscation import (
    LETTERS,
    DEOBFUSCATION_CHUNK_BYTES,
    CharacterModel,
)
from tidytill.llm.tasks import Columns, annotate
from tidytill.llm.texts import Texts
from tidytill.runtime.workspace import stage

# Candidate prefix lengths in bytes. A prefix can include the word's trailing space.
_CUE_LENGTHS = range(4, 13)
_MIN_ODDS_RATIO = 8.0
_MIN_LOG_LIKELIHOOD_RATIO = 10.0
_FIRST_STRENGTH, _FIRST_STRENGTH_WEIGHT = 0.4, 2.0
_NUM_ITERATIONS = 100
# Gaussian prior means and precisions for the logistic weights: intercept, evidence and length.
_PRIOR_WEIGHTS = np.array([-3.0, 4.0, 0.0])
_PRIOR_PRECISIONS = np.array([0.1, 0.5, 2.0])
_TYPICAL_WORDS = 300
_LETTER_OR_SPACE = bytes(byte if byte in LETTERS else ord(" ") for byte in range(256))


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-OR toxicity classifier over word prefixes, calibrated by logistic regression."""

    characters: Broadcast
    cues: Sequence[bytes]
    strengths: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_labelled: int = 20_000,
        max_cues: int = 5_000,
    ) -> "ToxicityModel":
        """Fit the character model on all documents and the classifier on labelled documents.

        ``labels`` needs ``doc_id`` and ``toxic`` columns. Selects up to ``max_cues`` cues from up
        to ``max_labelled`` documents, sampled by id hash and deduplicated by text and label.
        Null labels are ignored, and conflicting labels for a document resolve to toxic. No cues
        are selected unless both classes are present.
        """
        char_model = docs.sparkSession.sparkContext.broadcast(CharacterModel.fit(docs))
        sampled_labels = (
            labels.dropna(subset=["doc_id", "toxic"])
            .groupBy("doc_id")
            .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
            .orderBy(F.xxhash64("doc_id"), "doc_id")
            .limit(max_labelled)
        )
        normalized_docs = annotate(
            docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id"),
            lambda texts: [_normalize_texts(char_model.value, texts).strings()],
            "text string",
            ["toxic"],
            DEOBFUSCATION_CHUNK_BYTES,
        )
        examples = stage(normalized_docs.distinct(), "examples")
        cues = _select_cues(examples, max_cues)

        def match_cues(texts: Texts) -> Columns:
            hits = _Hits.of(texts, cues)
            offsets = np.searchsorted(hits.owners, np.arange(len(texts) + 1))
            return hits.word_counts, to_list_array(hits.cues, offsets)

        matches_df = annotate(
            examples, match_cues, "words long, cues array<int>", ["toxic"]
        )
        rows = sorted(matches_df.collect())
        targets = np.array([row.toxic for row in rows], float)
        hits = _Hits(
            np.array(
                [text_index for text_index, row in enumerate(rows) for _ in row.cues],
                np.int64,
            ),
            np.array([cue_id for row in rows for cue_id in row.cues], np.int64),
            np.array([row.words for row in rows], np.int64),
        )
        strengths = _fit_noisy_or(hits, targets, len(cues))
        weights = _fit_logistic(hits.features(strengths), targets)
        return cls(char_model, cues, strengths, weights)

    def score(
        self, docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return ``keep_cols``, the toxicity ``score`` and ``n_cues`` for each row.

        The score is the probability (0 to 1) that the text is toxic and depends only on the text.
        Null text is treated as empty and has no cues. Long texts are not truncated. Duplicate rows
        and rows with a null id are all scored, and empty input returns no rows. Result columns
        replace passthrough columns with the same name.
        """

        def score_texts(texts: Texts) -> Columns:
            hits = _Hits.of(_normalize_texts(self.characters.value, texts), self.cues)
            scores = _sigmoid(hits.features(self.strengths) @ self.weights)
            return scores, np.bincount(hits.owners, minlength=len(texts))

        return annotate(
            docs,
            score_texts,
            "score double, n_cues bigint",
            keep_cols,
            DEOBFUSCATION_CHUNK_BYTES,
        )


def _normalize_texts(char_model: CharacterModel, texts: Texts) -> Texts:
    """Deobfuscate texts, replace non-letters with spaces and append a trailing space."""
    restored = char_model.restore(texts)
    padded = np.insert(restored.data, restored.offsets[1:], ord(" ")).tobytes()
    return Texts(
        padded.translate(_LETTER_OR_SPACE), restored.offsets + np.arange(len(texts) + 1)
    )


def _select_cues(examples: DataFrame, max_cues: int) -> list[bytes]:
    """Select word prefixes with a strong, statistically significant association with toxicity."""
    word_counts = stage(
        examples.select(
            "toxic", F.explode(F.array_distinct(F.split("text", " "))).alias("word")
        )
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")
        ),
        "words",
    )
    toxic_total, clean_total = word_counts.select(F.sum("bad"), F.sum("good")).first()
    if not (toxic_total and clean_total):
        return []

    def llr_term(count_col: str, total: int) -> Column:
        expected = (F.col("bad") + F.col("good")) * (
            total / (toxic_total + clean_total)
        )
        return F.zeroifnull(F.col(count_col) * F.log(F.col(count_col) / expected))

    padded_word = F.concat("word", F.lit(" ")).cast("binary")
    candidates = (
        word_counts.withColumn("length", F.explode(F.lit(list(_CUE_LENGTHS))))
        .filter(F.col("length") <= F.length(padded_word))
        .groupBy(padded_word.substr(F.lit(1), F.col("length")).alias("cue"))
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .filter(
            F.col("bad") / toxic_total >= _MIN_ODDS_RATIO * F.col("good") / clean_total
        )
        .select(
            "cue",
            (llr_term("bad", toxic_total) + llr_term("good", clean_total)).alias(
                "evidence"
            ),
        )
        .filter(F.col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
        .orderBy(F.desc("evidence"), "cue")
        .limit(max_cues)
        .collect()
    )
    # A shorter prefix with no more evidence than a longer one would only add false positives.
    cues, redundant_prefixes = [], set()
    for _, _, cue in sorted(
        (-row.evidence, -len(row.cue.strip()), bytes(row.cue)) for row in candidates
    ):
        if cue not in redundant_prefixes:
            cues.append(cue)
            redundant_prefixes.update(cue[:length] for length in range(len(cue)))
    return cues


@dataclass(frozen=True)
class _Hits:
    """The text index and cue id of each distinct matching word, plus per-text word counts."""

    owners: np.ndarray
    cues: np.ndarray
    word_counts: np.ndarray

    @classmethod
    def of(cls, texts: Texts, cues: Sequence[bytes]) -> "_Hits":
        """Match each word against the cues using longest-prefix matching."""
        cue_texts = Texts.of(pa.array(cues, pa.binary()))
        lengths = np.diff(cue_texts.offsets)
        starts, ends = texts.runs(texts.data != ord(" "))
        best_cues = np.full(len(starts), -1)
        words = np.arange(len(starts))
        for length in np.unique(lengths):
            # Sort by length so the lookup prefers complete cues to prefixes of longer ones.
            cue_ids = np.argsort(lengths, kind="stable")[
                np.count_nonzero(lengths < length) :
            ]
            hashes = cue_texts.hash(
                cue_texts.offsets[cue_ids], cue_texts.offsets[cue_ids] + length
            )
            words = words[ends[words] - starts[words] + 1 >= length]
            prefix_hashes = texts.hash(starts[words], starts[words] + length)
            indices = (
                pc.index_in(prefix_hashes, pa.array(hashes)).fill_null(-1).to_numpy()
            )
            words = words[indices >= 0]
            matched_cues = cue_ids[indices[indices >= 0]]
            is_full_match = lengths[matched_cues] == length
            best_cues[words[is_full_match]] = matched_cues[is_full_match]
        words = np.flatnonzero(best_cues >= 0)
        text_indices = texts.owners(starts[words])
        _, duplicates = find_duplicate_indices(
            salted(texts.hash(starts[words], ends[words]), text_indices)
        )
        return cls(
            np.delete(text_indices, duplicates),
            np.delete(best_cues[words], duplicates),
            texts.count(starts),
        )

    def evidence(self, strengths: np.ndarray) -> np.ndarray:
        """Return each text's negative log probability that none of its cues makes it toxic."""
        return np.bincount(
            self.owners, -np.log1p(-strengths)[self.cues], len(self.word_counts)
        )

    def features(self, strengths: np.ndarray) -> np.ndarray:
        length = np.log1p(self.word_counts / _TYPICAL_WORDS)
        return np.column_stack(
            [np.ones(len(length)), np.log1p(self.evidence(strengths)), length]
        )


def _fit_noisy_or(hits: _Hits, targets: np.ndarray, cue_count: int) -> np.ndarray:
    """Estimate cue strengths with EM. The leak is the probability of toxicity without any cue."""
    exposures = np.bincount(hits.cues, minlength=cue_count) + _FIRST_STRENGTH_WEIGHT
    strengths = np.full(cue_count, _FIRST_STRENGTH)
    leak = 0.05
    for _ in range(_NUM_ITERATIONS):
        posterior_scale = targets / (1 - (1 - leak) * np.exp(-hits.evidence(strengths)))
        activations = strengths * np.bincount(
            hits.cues, posterior_scale[hits.owners], cue_count
        )
        strengths = (activations + _FIRST_STRENGTH * _FIRST_STRENGTH_WEIGHT) / exposures
        leak = (leak * posterior_scale.sum() + 0.05) / (len(targets) + 1)
    return strengths


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))


def _fit_logistic(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit logistic regression by Newton's method. A fixed Hessian bound prevents overshooting."""
    inverse_hessian = np.linalg.inv(
        features.T @ features / 4 + np.diag(_PRIOR_PRECISIONS)
    )
    weights = _PRIOR_WEIGHTS
    for _ in range(5 * _NUM_ITERATIONS):
        residuals = targets - _sigmoid(features @ weights)
        weights = weights + inverse_hessian @ (
            residuals @ features - _PRIOR_PRECISIONS * (weights - _PRIOR_WEIGHTS)
        )
    return weights
