"""Convert Python constants to Spark literals and small DataFrames."""

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def constant(value: Sequence[Any] | Mapping[str, Any], data_type: str) -> Column:
    """Build a literal column from a list or dict, sending it to Spark in a single call."""
    return F.from_json(F.lit(json.dumps(value, default=str)), data_type)


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return f"`{name.replace('`', '``')}`"


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from rows and a DDL schema without using a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(constant(rows, f"array<struct<{schema_ddl}>>"))
    )
