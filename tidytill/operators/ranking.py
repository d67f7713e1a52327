"""Global row numbers and running totals without moving all data to a single partition.

The data is split into consecutive blocks in sort order. Each block is numbered or summed
independently, and computing the block offsets takes only one row per block.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidytill.functions.literals import constant, quoted
from tidytill.operators.joins import lookup_join
from tidytill.runtime.parallelism import shuffle_partitions
from tidytill.runtime.workspace import checkpoint, stage


def rank_labels(summary_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a one-based ``position`` to a summary with one row per label, and sort by it."""
    position = F.row_number().over(Window.orderBy(*order_by))
    return summary_df.withColumn("position", position).orderBy("position")


def rank_rows(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add a one-based ``position`` to a DataFrame of any size. ``order_by`` must have no ties."""
    partitioned_df = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", F.spark_partition_id())
    )
    return add_row_numbers_by_block(partitioned_df, ["_range"], "position").drop(
        "_range"
    )


def add_row_numbers_by_block(
    df: DataFrame,
    block_cols: Sequence[str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add one-based row numbers, ordered by ``block_cols`` and then by existing row order.

    Each block must be a contiguous run of rows in one partition, such as a file split. Numbering
    restarts for each ``within`` group. Rows are staged with their local IDs before anything is
    derived from those IDs, so task retries cannot change the result.
    """
    staged_df = stage(
        df.withColumn(output_col, F.monotonically_increasing_id()), "numbered"
    )
    keys = [*within, *block_cols]
    blocks_df = staged_df.groupBy(*keys).agg(
        F.count("*").alias("_rows"), F.max(output_col).alias("_last")
    )
    if within:
        window = Window.partitionBy(*within).orderBy(*block_cols)
        blocks_df = blocks_df.withColumn("_so_far", F.sum("_rows").over(window))
    else:
        blocks_df = running_totals(blocks_df, block_cols, {"_so_far": F.col("_rows")})
    offsets_df = blocks_df.select(*keys, F.expr("_so_far - _last AS _shift"))
    return lookup_join(staged_df, offsets_df, keys, spread_by=output_col).select(
        (F.col(output_col) + F.col("_shift")).alias(output_col),
        *map(quoted, df.columns)
    )


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], exprs: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named integer expression."""
    partitioned_df = checkpoint(
        df.repartitionByRange(*order_by).withColumn("_block", F.spark_partition_id())
    )
    sums = (F.zeroifnull(F.sum(expr)).alias(name) for name, expr in exprs.items())
    block_totals = {
        row["_block"]: row
        for row in partitioned_df.groupBy("_block").agg(*sums).collect()
    }
    num_blocks = max([shuffle_partitions(df.sparkSession) - 1, *block_totals]) + 1

    def get_block_offset(name: str) -> Column:
        totals = (
            block_totals[i][name] if i in block_totals else 0 for i in range(num_blocks)
        )
        return constant(list(accumulate(totals, initial=0)), "array<bigint>")[
            F.col("_block")
        ]

    window = (
        Window.partitionBy("_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: get_block_offset(name) + F.sum(expr).over(window)
        for name, expr in exprs.items()
    }
    # Hash partitioning on the block ID would give some tasks several blocks and others none.
    return (
        partitioned_df.repartitionById(num_blocks, "_block")
        .withColumns(running_sums)
        .drop("_block")
    )
