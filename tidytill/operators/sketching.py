"""Two-stage sketch aggregation for groups of any size.

In a plain aggregation, one task merges a sketch from every input split, and there may be a million.
Here the splits are assigned to buckets that are merged in parallel, followed by a final merge.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.runtime.parallelism import shuffle_partitions


@dataclass(frozen=True)
class Sketch:
    """An aggregate expression paired with the function that merges its partial results."""

    build: Column
    merge: Callable[[str], Column]

    @classmethod
    def count(cls, column: str) -> "Sketch":
        return cls(F.count(column), F.sum)

    @classmethod
    def quantiles(cls, column: str, sketch_size: int) -> "Sketch":
        agg_expr = F.kll_sketch_agg_double(F.col(column).cast("double"), sketch_size)
        return cls(agg_expr, lambda name: F.kll_merge_agg_double(name, sketch_size))

    @classmethod
    def distinct_values(cls, column: Column, lg_config_k: int) -> "Sketch":
        return cls(F.hll_sketch_agg(column, lg_config_k), F.hll_union_agg)

    @classmethod
    def frequent_values(cls, column: str, max_items_tracked: int) -> "Sketch":
        agg_expr = F.expr(f"approx_top_k_accumulate({column}, {max_items_tracked})")
        return cls(
            agg_expr,
            lambda name: F.expr(f"approx_top_k_combine({name}, {max_items_tracked})"),
        )


def sketch_groups(
    df: DataFrame, by: Sequence[str], sketches: Mapping[str, Sketch]
) -> DataFrame:
    """Return one row per group, with a column for each named sketch."""
    merge_bucket = F.spark_partition_id() % shuffle_partitions(df.sparkSession)
    return (
        df.withColumn("_lane", merge_bucket)
        .groupBy(*by, "_lane")
        .agg(*(sketch.build.alias(name) for name, sketch in sketches.items()))
        .groupBy(*by)
        .agg(*(sketch.merge(name).alias(name) for name, sketch in sketches.items()))
    )
