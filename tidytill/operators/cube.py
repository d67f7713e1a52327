"""Cube aggregation with additive measures and an exact distinct count.

``DataFrame.cube`` with a distinct count shuffles every row once per grouping set. This version
expands grouping sets only from pre-aggregated totals, and from each counted value's distinct
dimension combinations after repartitioning by that value. The number of combinations is bounded
by the cardinality of the dimensions, even for a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cube_with_distinct(
    df: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[Column],
    distinct_col: str,
    count_col: str,
) -> DataFrame:
    """Compute ``measures`` and a distinct count for every subset of ``dimensions``.

    ``measures`` must be aliased, additive aggregates. ``count_col`` holds the distinct count of
    ``distinct_col``. ``level`` is a bitmask of the rolled-up dimensions, with the first dimension
    as the most significant bit. A row with a null dimension value is counted only in grouping
    sets where that dimension is rolled up.
    """
    base_totals_df = df.groupBy(*dimensions).agg(*measures)
    masked_dimensions = {
        name: F.expr(f"if(level & {bit} = 0, {name}, NULL)")
        for name, bit in _dimension_bitmasks(dimensions)
    }
    totals_df = (
        base_totals_df.select(
            "*", F.posexplode(_group_ids(dimensions)).alias("level", "_group")
        )
        .dropna(subset="_group")
        .withColumns(masked_dimensions)
        .groupBy("_group", "level", *dimensions)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in base_totals_df.columns[len(dimensions) :]
            )
        )
    )
    distinct_counts_df = (
        df.select(distinct_col, *dimensions)
        .dropna(subset=distinct_col)
        .distinct()
        .repartition(distinct_col)
        .groupBy(distinct_col)
        .agg(
            F.array_distinct(F.flatten(F.collect_list(_group_ids(dimensions)))).alias(
                "_groups"
            )
        )
        .select(F.explode("_groups").alias("_group"))
        .groupBy("_group")
        .agg(F.count("*").alias(count_col))
    )
    return (
        totals_df.join(distinct_counts_df, "_group", "left")
        .fillna(0, subset=count_col)
        .drop("_group")
    )


def _dimension_bitmasks(dimensions: Sequence[str]) -> list[tuple[str, int]]:
    return [(name, 1 << position) for position, name in enumerate(reversed(dimensions))]


def _group_ids(dimensions: Sequence[str]) -> Column:
    """Return an array of 64-bit group hashes, one per level; null where a grouping key is null."""

    def build_group_id_sql(level: int) -> str:
        group_keys = [
            str(level),
            *(name for name, bit in _dimension_bitmasks(dimensions) if not level & bit),
        ]
        not_null_sql = " AND ".join(f"{key} IS NOT NULL" for key in group_keys)
        return f"if({not_null_sql}, xxhash64({', '.join(group_keys)}), NULL)"

    return F.expr(
        f"array({', '.join(map(build_group_id_sql, range(1 << len(dimensions))))})"
    )
