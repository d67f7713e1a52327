"""Per-group modes and exact medians."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.functions.aggregates import argmax_label
from tidytill.operators.quantiles import exact_quantiles
from tidytill.operators.skew import HotKeys
from tidytill.runtime.workspace import checkpoint

# Column holding the number of source rows represented by each pre-aggregated row.
ROW_COUNT_COLUMN = "_rows"


def typical_values(
    df: DataFrame,
    by: Sequence[str],
    modes: Sequence[str] = (),
    medians: Sequence[str] = (),
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return one row per group with each column's mode or median, keeping the column names.

    Null values and rows with a null key are ignored. Mode ties resolve to the smallest value.

    Intended for keys such as customer IDs, where nearly all groups are small. Spark's ``mode`` and
    ``median`` buffer a whole group in one task, so they are only used for groups whose row count
    is known to be small. Hot keys are handled by ``counted_typical_values``.
    """
    df = df.dropna(subset=list(by))
    hot_keys = HotKeys.of(df, by) if hot_keys is None else hot_keys
    small_group_stats = (
        (df.filter(~hot_keys.is_hot) if hot_keys else df)
        # For small groups, shuffling raw rows is cheaper than shuffling partial aggregation state.
        .repartition(*by)
        .groupBy(*by)
        .agg(
            *(F.mode(name, deterministic=True).alias(name) for name in modes),
            *(F.median(name).alias(name) for name in medians),
        )
    )
    if not hot_keys:
        return small_group_stats
    return small_group_stats.union(
        counted_typical_values(df.filter(hot_keys.is_hot), by, modes, medians)
    )


def counted_typical_values(
    df: DataFrame,
    by: Sequence[str],
    modes: Sequence[str] = (),
    medians: Sequence[str] = (),
) -> DataFrame:
    """Compute the same result as ``typical_values`` for groups of any size, or the whole table.

    Counting rows by group and value distributes each group across the cluster. Only the top
    candidates are merged in the final aggregation.
    """
    grouping_sets = [[name] for name in (*modes, *medians)]
    counts = count_combinations(
        df.dropna(subset=list(by)) if by else df, grouping_sets, by
    )
    return typical_of_counts(
        checkpoint(counts) if medians else counts, by, modes, medians
    )


def count_combinations(
    df: DataFrame, grouping_sets: Sequence[Sequence[str]], by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per value combination for several grouping sets in a single pass.

    Counts are returned in ``ROW_COUNT_COLUMN``. The ``by`` columns are added to every grouping
    set. Columns outside a row's grouping set are null.
    """
    columns = dict.fromkeys(name for grouping in grouping_sets for name in grouping)
    grouped = df.groupingSets(
        [[*by, *grouping] for grouping in grouping_sets], *by, *columns
    )
    return grouped.agg(F.count("*").alias(ROW_COUNT_COLUMN))


def typical_of_counts(
    counts: DataFrame,
    by: Sequence[str],
    modes: Sequence[str] = (),
    medians: Sequence[str] = (),
) -> DataFrame:
    """Compute per-group modes and medians from the output of ``count_combinations``.

    Each column must appear in exactly one grouping set together with ``by``.
    """
    if by:
        counts = counts.dropna(subset=list(by))
    partial_dfs = []
    if modes:
        per_column = counts.groupingSets([[*by, name] for name in modes], *by, *modes)
        partial_dfs.append(
            per_column.agg(F.sum(ROW_COUNT_COLUMN).alias(ROW_COUNT_COLUMN))
        )
    if medians:
        partial_dfs.append(_medians(counts, by, medians))
    return (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), partial_dfs
        )
        .groupBy(*by)
        .agg(
            *(argmax_label(name, ROW_COUNT_COLUMN).alias(name) for name in modes),
            *(F.max(name).alias(name) for name in medians),
        )
    )


def _medians(counts: DataFrame, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Return one weighted median row per group and column, with the other columns set to null."""
    column_name = F.col("column_name")
    median = F.col("values")[0]
    return exact_quantiles(counts, columns, [0.5], by, weight=ROW_COUNT_COLUMN).select(
        *by, *(F.when(column_name == name, median).alias(name) for name in columns)
    )
