"""Broadcast and salted lookup joins for data whose join keys may be heavily skewed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from tidytill.operators.skew import HotKeys
from tidytill.runtime.workspace import checkpoint_with_aggregates

BROADCAST_LIMIT_SETTING = "spark.tidytill.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 100 * 1024 * 1024
# A small table may span thousands of nearly empty partitions, so cap the tasks that read it.
_BROADCAST_COLLECT_TASKS = 8


def estimate_size_in_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the size of ``df`` in a join's hash table."""
    size_exprs = [str(32 + 8 * len(df.columns))]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(f"coalesce(2 * octet_length(to_json(`{field.name}`)), 0)")
    return F.expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(spark: SparkSession, size_bytes: int) -> bool:
    """Return whether a table of this size is within the broadcast limit."""
    return size_bytes <= broadcast_limit(spark)


@dataclass(frozen=True)
class SideTable:
    """A materialized lookup table with a size estimate and at most a few rows per join key."""

    rows: DataFrame
    keys: Sequence[str]
    size: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "SideTable":
        """Checkpoint ``df`` to shared storage and estimate its size."""
        checkpointed_df, metrics = checkpoint_with_aggregates(
            df, size=estimate_size_in_bytes(df)
        )
        return cls(checkpointed_df, keys, metrics["size"])

    @property
    def is_small(self) -> bool:
        return fits_broadcast(self.rows.sparkSession, self.size)

    def join_onto(
        self,
        df: DataFrame,
        spread_by: str,
        how: str = "left",
        hot_keys: HotKeys | None = None,
    ) -> DataFrame:
        """Join this table to ``df``, by broadcast if it is small or else with ``salted_join``."""
        if self.is_small:
            return df.join(
                F.broadcast(self.rows.coalesce(_BROADCAST_COLLECT_TASKS)),
                list(self.keys),
                how,
            )
        return salted_join(df, self.rows, self.keys, spread_by, how, hot_keys)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Materialize ``lookup_df`` and join it to ``df``, choosing the join strategy by its size."""
    return SideTable.of(lookup_df, keys).join_onto(df, spread_by, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Run a left, inner, semi or anti shuffle join, salting the hot keys of ``df``.

    The salt is a hash of the ``spread_by`` column, which must vary within a key. Matching rows of
    ``lookup_df`` are replicated for each salt value. The salt is deterministic, so task retries
    partition rows identically. Hot keys are detected from ``df`` unless provided.
    """
    num_salts = (HotKeys.of(df, keys) if hot_keys is None else hot_keys).shares
    # Equal keys only produce the same hash if their types match.
    lookup_df = lookup_df.withColumns(
        {key: F.col(key).cast(df.schema[key].dataType) for key in keys}
    )
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), num_salts).cast("int")
    )
    replicated_df = lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )
