"""Data skew detection: finding hot keys with too many rows for one task."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.functions.literals import constant
from tidytill.runtime.parallelism import shuffle_partitions

MIN_HOT_ROWS_SETTING = "spark.tidytill.minHotRows"
_DEFAULT_MIN_HOT_ROWS = 20_000

_MIN_BUCKETS, _MAX_BUCKETS = 1 << 10, 1 << 16

# The column names that make up a grouping or join key.
Keys = tuple[str, ...]


@dataclass(frozen=True, eq=False)
class HotKeys:
    """The keys of a DataFrame that would fill more than a quarter of a shuffle partition.

    Keys are hashed into a bounded number of buckets whose rows are counted exactly in one pass,
    so the cost is independent of key cardinality. The few keys that collide with a hot key are
    also treated as hot. Null keys are handled like any other key.
    """

    _bucket: Column
    _shares: list[int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        return cls.of_each(df, [tuple(keys)])[tuple(keys)]

    @classmethod
    def of_each(cls, df: DataFrame, groupings: Sequence[Keys]) -> dict[Keys, "HotKeys"]:
        """Detect the hot keys for several groupings of ``df`` in a single pass."""
        if not groupings:
            return {}
        quarter_partitions = 4 * shuffle_partitions(df.sparkSession)
        num_buckets = min(max(8 * quarter_partitions, _MIN_BUCKETS), _MAX_BUCKETS)
        buckets = [
            F.pmod(F.xxhash64(*keys), num_buckets).cast("int") for keys in groupings
        ]
        bucket_ids = F.explode(
            F.array(*(i * num_buckets + bucket for i, bucket in enumerate(buckets)))
        )

        counts = dict(
            df.select(bucket_ids.alias("cell")).groupBy("cell").count().collect()
        )
        num_rows = sum(counts.values()) // len(groupings)
        hot_threshold = max(
            num_rows / min(quarter_partitions, num_buckets // 4),
            int(
                df.sparkSession.conf.get(
                    MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)
                )
            ),
        )
        salt_counts = [
            (
                math.ceil(counts[bucket_id] * num_buckets / num_rows)
                if counts.get(bucket_id, 0) > hot_threshold
                else 1
            )
            for bucket_id in range(len(groupings) * num_buckets)
        ]
        return {
            keys: cls(buckets[i], salt_counts[i * num_buckets : (i + 1) * num_buckets])
            for i, keys in enumerate(groupings)
        }

    def __bool__(self) -> bool:
        return max(self._shares) > 1

    @property
    def shares(self) -> Column:
        """The number of salt values for a row's key; 1 if the key is not hot.

        Each salt value covers as many rows as an average bucket. That is fine-grained enough to
        balance tasks, and replicating another table's rows per salt at most doubles that table.
        """
        return constant(self._shares, "array<int>")[self._bucket]

    @property
    def is_hot(self) -> Column:
        return self.shares > 1
