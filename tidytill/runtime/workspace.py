"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is kept there outlives any executor, so losing one never restarts a job from its input.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Row, SparkSession

from tidytill.runtime.filesystem import Location, OwnFolder
from tidytill.runtime.parallelism import shuffle_partitions

# Parquet codec for tables as large as a job's input, where size matters more than CPU time.
HIGH_COMPRESSION_CODEC = "zstd"

_CHECKPOINT_SETTING = "spark.checkpoint.dir"
_setup_lock = threading.Lock()
_pending_cleanup: ContextVar[list[OwnFolder]] = ContextVar("to_release")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    with _setup_lock:
        checkpoint_dir = (
            spark.conf.get(_CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
        )
        if checkpoint_dir is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    f"Set {_CHECKPOINT_SETTING} to a folder all executors share."
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tidytill-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory, valid until the application exits."""
    root = Location(spark, get_checkpoint_dir(spark))
    return (root.make_temporary_folder(f"tidytill-{uuid.uuid4().hex}") / name).path


def stage(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Materialize a DataFrame as Parquet for reuse, so each read benefits from column pruning."""
    path = scratch_path(df.sparkSession, name)
    _pending_cleanup.get([]).append(Location(df.sparkSession, path).claim())
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def releasing_stages() -> Iterator[None]:
    """Delete tables this thread stages in the block on block exit instead of application exit.

    Any data needed afterwards must be written elsewhere before the block exits.
    """
    token = _pending_cleanup.set(staging_dirs := [])
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for staging_dir in staging_dirs:
            staging_dir.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage; cheaper than ``stage`` for small data."""
    get_checkpoint_dir(df.sparkSession)
    # Re-alias the columns to avoid ambiguous references when joining back to the source DataFrame.
    return df.checkpoint().toDF(*df.columns)


def checkpoint_with_aggregates(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Checkpoint a DataFrame and return it with a row of aggregates for driver-side decisions."""
    checkpointed_df = checkpoint(df)
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    # Coalesce because launching a task costs more than reading a checkpointed partition.
    spark = df.sparkSession
    num_tasks = max(
        spark.sparkContext.defaultParallelism, shuffle_partitions(spark) // 16
    )
    return (
        checkpointed_df,
        checkpointed_df.coalesce(num_tasks).select(*agg_exprs).collect()[0],
    )
