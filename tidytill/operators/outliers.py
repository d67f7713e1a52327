"""Outlier detection for monetary amounts using the upper interquartile range (IQR) fence.

Quartiles and fences are computed in cents, where they are exact, so rounding errors never turn
an amount equal to its fence into an outlier.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.functions.money import CENTS_PER_UNIT, from_cents, to_cents
from tidytill.operators.joins import SideTable
from tidytill.operators.quantiles import exact_quantiles
from tidytill.operators.ranking import running_totals
from tidytill.runtime.workspace import checkpoint, stage

IQR_MULTIPLIER = 1.5


def upper_fence(q1: Column, q3: Column) -> Column:
    """Return Tukey's upper fence; values strictly above it are outliers."""
    return q3 + IQR_MULTIPLIER * (q3 - q1)


def iqr_fences(df: DataFrame, amount_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute exact ``q1``, ``median``, ``q3``, ``iqr`` and ``upper_fence`` per non-empty group."""
    cents_df = df.select(*by, to_cents(amount_col).alias("cents"))
    stats = _fence_columns(*(F.col("values")[index] for index in range(3)))
    return exact_quantiles(cents_df, ["cents"], [0.25, 0.5, 0.75], by).select(
        *by, *stats.values()
    )


def fence_from_quartiles(*quartiles: float | None) -> dict[str, Column]:
    """Build the ``overall_fence`` columns from three precomputed quartiles.

    Quartiles of integer cents are multiples of a quarter cent, so inputs are rounded to that.
    """
    quartile_cents = (
        F.lit(quartile).cast("double") * CENTS_PER_UNIT for quartile in quartiles
    )
    return _fence_columns(*(F.rint(4 * cents) / 4 for cents in quartile_cents))


def _fence_columns(q1: Column, median: Column, q3: Column) -> dict[str, Column]:
    stats_in_cents = {
        "q1": q1,
        "median": median,
        "q3": q3,
        "iqr": q3 - q1,
        "upper_fence": upper_fence(q1, q3),
    }
    return {name: from_cents(stat).alias(name) for name, stat in stats_in_cents.items()}


def overall_fence(df: DataFrame, amount_col: str) -> dict[str, Column]:
    """Return the ungrouped ``iqr_fences`` as named literals, null if there are no values.

    A literal fence can be pushed down to the file scan, which enables data skipping.
    """
    fences_df = iqr_fences(df, amount_col)
    row = fences_df.first()
    return {
        name: F.lit(row and row[name]).cast("double").alias(name)
        for name in fences_df.columns
    }


def trim_outliers_iteratively(df: DataFrame, amount_col: str, by: str) -> DataFrame:
    """Remove each group's outliers, recomputing quartiles on each iteration, until none remain.

    Returns ``rounds`` (the iterations that removed rows), ``kept_rows``, ``removed_rows``,
    ``final_fence`` and ``kept_average`` per non-null group.

    The remaining rows are always a prefix of a group's sorted amounts. The input is therefore
    scanned once to rank its distinct amounts, and each iteration only lowers a group's cutoff.
    """
    ranked_df = _rank_amounts(df, amount_col, by)
    groups_df = ranked_df.groupBy(by).agg(
        F.min(F.col("rows_to") - F.col("rows")).alias("start"),
        F.sum("rows").alias("all_rows"),
        F.sum("rows").alias("kept_rows"),
        F.lit(0).alias("rounds"),
    )
    state = SideTable.of(groups_df, [by])
    while True:
        # Every iteration has one row per group, so the initial size estimate remains valid.
        fences = replace(state, rows=_recompute_fences(ranked_df, state, by))
        groups_df = checkpoint(_trim_once(ranked_df, fences))
        if groups_df.filter("shrank").isEmpty():
            break
        state = replace(state, rows=groups_df)
    return groups_df.select(
        by,
        "rounds",
        "kept_rows",
        (F.col("all_rows") - F.col("kept_rows")).alias("removed_rows"),
        from_cents("fence").alias("final_fence"),
        from_cents(F.col("kept_cents") / F.col("kept_rows")).alias("kept_average"),
    )


def _rank_amounts(df: DataFrame, amount_col: str, by: str) -> DataFrame:
    """Rank distinct amounts by group; each spans the ranks ``[rows_to - rows, rows_to)``."""
    counts_df = (
        df.dropna(subset=[by, amount_col])
        .groupBy(by, to_cents(amount_col).alias("cents"))
        .agg(F.count("*").alias("rows"))
    )
    return stage(
        running_totals(counts_df, [by, "cents"], {"rows_to": F.col("rows")}), "ranked"
    )


def _recompute_fences(ranked_df: DataFrame, state: SideTable, by: str) -> DataFrame:
    """Return each group's state with a ``fence`` computed from its remaining rows."""
    ranks = [f"(kept_rows - 1) * {probability}D" for probability in (0.25, 0.75)]
    round_fns = ("floor", "ceil")

    def contains_rank(round_fn: str, rank: str) -> str:
        return f"rows_to - start - {round_fn}({rank}) BETWEEN 1 AND rows"

    def interpolate_quartile(rank: str) -> Column:
        low, high = (
            f"max(cents) FILTER (WHERE {contains_rank(fn, rank)})" for fn in round_fns
        )
        return F.expr(f"{low} + ({high} - {low}) * ({rank} % 1)")

    return (
        state.join_onto(ranked_df, spread_by="cents", how="inner")
        .filter(
            " OR ".join(contains_rank(fn, rank) for rank in ranks for fn in round_fns)
        )
        .groupBy(by, "start", "all_rows", "kept_rows", "rounds")
        .agg(upper_fence(*map(interpolate_quartile, ranks)).alias("fence"))
    )


def _trim_once(ranked_df: DataFrame, fences: SideTable) -> DataFrame:
    """Return each group's state after trimming at its fence. Removed rows are never restored."""
    return (
        fences.join_onto(ranked_df, spread_by="cents", how="inner")
        .filter("cents <= fence AND rows_to <= start + kept_rows")
        .groupBy(*fences.rows.columns)
        .agg(
            F.expr("sum(rows) AS remaining"), F.expr("sum(rows * cents) AS kept_cents")
        )
        .withColumns(
            {
                "shrank": F.expr("remaining < kept_rows"),
                "rounds": F.expr("rounds + int(remaining < kept_rows)"),
                "kept_rows": F.col("remaining"),
            }
        )
    )
