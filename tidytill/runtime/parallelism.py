"""Helpers for partitioning data and running Spark actions concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Kept small because shuffle data is several times larger than the same rows in Parquet.
_FILE_BYTES_PER_PARTITION = 8 * 1024 * 1024


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def has_low_parallelism(scan_df: DataFrame) -> bool:
    """Return whether a file scan would use at most a quarter of the cores.

    Parquet is split by row group, and many tools write a million rows as a single row group.
    """
    spark = scan_df.sparkSession
    if scan_df.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism:
        return False
    return has_too_few_tasks(
        spark, scan_df.select(F.spark_partition_id()).distinct().count()
    )


def has_too_few_tasks(spark: SparkSession, num_tasks: int) -> bool:
    """Return whether ``num_tasks`` tasks would use at most a quarter of the cores."""
    return 4 * num_tasks <= spark.sparkContext.defaultParallelism


def repartition_across_cores(
    df: DataFrame, id_column: str, file_bytes: int
) -> DataFrame:
    """Hash-partition by ``id_column`` into one partition per core, or more for large inputs."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(num_cores, file_bytes // _FILE_BYTES_PER_PARTITION), id_column
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order.

    This keeps one action's straggler tasks from leaving the rest of the cluster idle.
    """
    if len(actions) <= 1:
        return [action() for action in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
