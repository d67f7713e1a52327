"""MLlib regression on categorical features, fitted to pre-aggregated data.

Rows with identical features are aggregated into one weighted example. This takes a single scan,
after which the cost of an MLlib iteration depends on the number of distinct examples rather than
the input row count.
"""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.functions.numbers import round_to_integer
from tidytill.runtime.workspace import checkpoint_with_aggregates

_NUM_HASHED_FEATURES = 1 << 14
_EXAMPLES_PER_TASK = 500_000
_FIT_PARAMS = {
    "labelCol": "_outcome",
    "weightCol": "count",
    "regParam": 1e-3,
    "tol": 1e-5,
}

# Sum outcomes as fixed-point integers so that their means do not depend on partitioning.
_OUTCOME_SCALE = 1000


def predict_probability(
    train_df: DataFrame,
    df: DataFrame,
    features: Sequence[Column],
    outcome: str,
    name: str,
) -> DataFrame:
    """Fit logistic regression on ``train_df`` and add the probability that binary ``outcome`` is 1."""
    examples_df = train_df.groupBy(
        *_to_categorical_columns(features), F.col(outcome).alias("_outcome")
    ).count()
    estimator = LogisticRegression(family="binomial", **_FIT_PARAMS)
    return _predict(
        estimator,
        examples_df,
        df,
        features,
        vector_to_array(F.col("probability"))[1],
        name,
    )


def predict_mean(
    train_df: DataFrame,
    df: DataFrame,
    features: Sequence[Column],
    outcome: str,
    name: str,
) -> DataFrame:
    """Fit linear regression on ``train_df`` and add the expected value of ``outcome``."""
    mean = (
        F.sum(round_to_integer(F.col(outcome) * _OUTCOME_SCALE))
        / F.count("*")
        / _OUTCOME_SCALE
    )
    examples_df = train_df.groupBy(*_to_categorical_columns(features)).agg(
        mean.alias("_outcome"), F.count("*").alias("count")
    )
    estimator = LinearRegression(solver="l-bfgs", **_FIT_PARAMS)
    return _predict(estimator, examples_df, df, features, F.col("prediction"), name)


def _feature_column_names(features: Sequence[Column]) -> list[str]:
    return [f"_feature_{index}" for index in range(len(features))]


def _to_categorical_columns(features: Sequence[Column]) -> list[Column]:
    named_features = zip(features, _feature_column_names(features), strict=True)
    return [feature.cast("string").alias(name) for feature, name in named_features]


def _predict(
    estimator: Estimator,
    examples_df: DataFrame,
    df: DataFrame,
    features: Sequence[Column],
    prediction: Column,
    name: str,
) -> DataFrame:
    """Fit ``estimator`` and add its predictions to ``df`` as the column ``name``.

    Null and unseen categories contribute nothing. Predictions are null if there are no examples.
    """
    examples_df, stats = checkpoint_with_aggregates(examples_df, examples=F.count("*"))
    if not stats.examples:
        return df.withColumn(name, F.lit(None).cast("double"))

    # Deterministic partitioning and ordering make the fit reproducible.
    num_partitions = math.ceil(stats.examples / _EXAMPLES_PER_TASK)
    examples_df = examples_df.repartition(
        num_partitions, *examples_df.columns
    ).sortWithinPartitions(examples_df.columns)
    hasher = FeatureHasher(
        numFeatures=_NUM_HASHED_FEATURES,
        inputCols=_feature_column_names(features),
        outputCol="features",
    )
    model = estimator.fit(hasher.transform(examples_df))
    scored_df = model.transform(
        hasher.transform(df.select("*", *_to_categorical_columns(features)))
    )
    return scored_df.select(*df.columns, prediction.alias(name))
