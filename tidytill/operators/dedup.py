"""Deduplication by row and by key.

Every operator reduces each key's rows map-side before the shuffle, so heavily duplicated rows or
keys do not cause skew. Nulls compare equal.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidytill.operators.key_filter import KeyFilter, key_hash
from tidytill.runtime.parallelism import has_too_few_tasks
from tidytill.runtime.workspace import checkpoint_with_aggregates


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, with their 1-based rank in ``rank_col``.

    Spark plans a limit on ``row_number`` as a group limit on both sides of the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by ``order_by``. ``dropDuplicates`` keeps an arbitrary one."""
    return top_per_key(df, keys, order_by, 1, "_place").drop("_place")


@dataclass(frozen=True)
class RepeatedKeys:
    """Candidate duplicate keys in a DataFrame, detected by shuffling only the key hashes."""

    suspects: KeyFilter
    _tasks: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "RepeatedKeys":
        """Find candidate duplicates and estimate the partition count in one scan of the keys."""
        duplicate_hashes_df, stats = checkpoint_with_aggregates(
            df.select(
                key_hash(keys).alias("hashed"), F.spark_partition_id().alias("task")
            )
            .groupBy("hashed")
            .agg(F.count("*").alias("copies"), F.min("task").alias("task"))
            .selectExpr("if(copies > 1, hashed, NULL) AS hashed", "task")
            .distinct(),
            tasks=F.count_distinct("task"),
        )
        return cls(
            KeyFilter.of(duplicate_hashes_df.dropna(), keys, "hashed"), stats.tasks
        )

    def keep_first(self, df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
        """Apply ``keep_first`` to the scanned DataFrame without shuffling rows with unique keys.

        If it has too few partitions, all rows are shuffled to increase downstream parallelism.
        """
        if has_too_few_tasks(df.sparkSession, self._tasks):
            return keep_first(df, self.suspects.keys, order_by)
        candidates_df, unique_df = self.suspects.split(df)
        return unique_df.union(keep_first(candidates_df, self.suspects.keys, order_by))


def dedup_rows(df: DataFrame, columns: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate on ``columns``, keeping the minimum ``order_col`` and a row count, ``copies``."""
    return (
        df.groupBy(*columns)
        .agg(F.min(order_col).alias(order_col), F.count("*").alias("copies"))
        .select(order_col, "copies", *columns)
    )


def dedup_by_key(
    df: DataFrame, key: str, columns: Sequence[str], order_col: str
) -> DataFrame:
    """Return the first row per key, with total (``copies``) and distinct (``versions``) counts."""
    return (
        dedup_rows(df, columns, order_col)
        .groupBy(key)
        .agg(
            F.min(order_col).alias(order_col),
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min_by(F.struct(*columns), order_col).alias("_first"),
        )
        .select(order_col, "copies", "versions", "_first.*")
    )
