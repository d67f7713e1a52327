"""Filters for columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows like ``where``, but prevent predicate pushdown.

    Spark would push the predicate below the projection that computes its columns, re-parsing a
    string for every reference to the parsed value. Exploding an array that is null for rejected
    rows is an equivalent filter that the optimizer does not move.
    """
    return df.withColumn("_kept", F.explode(F.when(condition, F.array(F.lit(1))))).drop(
        "_kept"
    )
