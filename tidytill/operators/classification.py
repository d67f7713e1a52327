"""A naive Bayes classifier for short texts, implemented with aggregations and joins.

The model is a DataFrame with one row per word and label, so it scales to any vocabulary size.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidytill.functions.aggregates import argmax_label
from tidytill.functions.text import lower_case
from tidytill.operators.joins import lookup_join
from tidytill.runtime.workspace import checkpoint

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Sentinel token appended to every text. Its weight is the label's log prior.
_PRIOR_TOKEN = ""

# Additive smoothing: a pseudocount per word, split across labels in proportion to their priors.
_SMOOTHING = 0.5

# Store weights as fixed-point integers so that their sums do not depend on summation order.
_WEIGHT_SCALE = 1_000_000


def predict_labels(
    df: DataFrame, text_col: str, label: str, prediction_col: str
) -> DataFrame:
    """Add each distinct text's predicted label as ``prediction_col``, training on non-null labels.

    Matching is case-insensitive. A text with no known words gets the most frequent label.
    """
    keyed_df = df.withColumn("_text_id", F.unhex(F.sha2(text_col, 256)))
    # Lowercase, then uppercase, so that letters such as the sharp s match their capital forms.
    tokens = F.regexp_extract_all(
        F.upper(lower_case(F.col(text_col))), F.lit(_WORD_PATTERN), 0
    )
    words_df = checkpoint(
        keyed_df.select(
            "_text_id",
            F.col(label).alias("label"),
            F.explode(F.array_append(F.array_distinct(tokens), _PRIOR_TOKEN)).alias(
                "word"
            ),
        )
    )
    predictions_df = (
        lookup_join(
            words_df.drop("label"),
            _word_weights(words_df),
            ["word"],
            "_text_id",
            "inner",
        )
        .groupBy("_text_id", "label")
        .agg(F.sum("weight").alias("score"))
        .groupBy("_text_id")
        .agg(argmax_label("label", "score").alias(prediction_col))
    )
    return keyed_df.join(predictions_df, "_text_id", "left").drop("_text_id")


def _word_weights(words_df: DataFrame) -> DataFrame:
    """Compute each word's log-likelihood per label, relative to a label never seen with it."""
    counts_df = words_df.dropna(subset="label").groupBy("word", "label").count()
    label_fraction = F.col("count") / F.sum("count").over(Window.partitionBy())
    priors_df = counts_df.filter(F.col("word") == _PRIOR_TOKEN).select(
        "label", label_fraction.alias("prior")
    )
    weight = F.when(F.col("word") == _PRIOR_TOKEN, F.log("prior")).otherwise(
        F.log1p(F.col("count") / (_SMOOTHING * F.col("prior")))
    )
    return lookup_join(counts_df, priors_df, ["label"], spread_by="word").select(
        "word", "label", F.rint(weight * _WEIGHT_SCALE).cast("bigint").alias("weight")
    )
