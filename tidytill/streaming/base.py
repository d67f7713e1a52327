"""Base class for streaming jobs, covering the file source, checkpointing and query execution."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidytill.runtime.filesystem import Location
from tidytill.runtime.workspace import scratch_path
from tidytill.sources.tables import write_table

_MAX_BATCH_BYTES = 256 * 1024**3

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """Base class for jobs that stream Parquet files into tables under ``output_dir``.

    The streaming checkpoint is stored in the same directory. On restart, Spark replays the
    uncommitted micro-batch with the same batch ID, so ``write_batch`` must be idempotent.

    Jobs do not set a watermark, because late-arriving orders must never be dropped.
    """

    source_schema: ClassVar[StructType]

    # Whether streaming state is unbounded and must be kept off the executor heap, in RocksDB.
    has_growing_state: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, source_path: str, output_dir: str):
        self._spark = spark
        self._source = Location(spark, source_path.rstrip("/")).require()
        self._output_dir = output_dir.rstrip("/")

    @abstractmethod
    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Transform the input stream. New and updated rows are passed to ``write_batch``."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output tables.

        If ``transform`` is stateful, a replayed batch must be consumed again rather than skipped,
        because Spark only commits state as the rows are read.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output persisted so far."""

    def start(
        self, interval: str | None = None, max_files: int | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if unset, with ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.transform(self._read(max_files))
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
            .trigger(**trigger)
            .option("checkpointLocation", self._path("_checkpoint"))
        )
        with _apply_default_settings(
            self._spark, _ROCKSDB_SETTINGS if self.has_growing_state else {}
        ):
            return writer.start()

    def catch_up(self, max_files: int | None = None) -> DataFrame:
        """Process all files that have arrived since the last run and return the result."""
        self.start(max_files=max_files).awaitTermination()
        return self.result()

    def _path(self, name: str) -> str:
        return f"{self._output_dir}/{name}"

    @cached_property
    def _scratch(self) -> Location:
        return Location(self._spark, scratch_path(self._spark, "batches"))

    @contextmanager
    def _staged(self, batch_df: DataFrame) -> Iterator[DataFrame]:
        """Materialize a micro-batch as Parquet for reuse, and delete the files on exit.

        Spark's cache takes far more space and makes each task read back an entire input split.
        """
        location = self._scratch / uuid.uuid4().hex
        staging_dir = location.claim()
        try:
            yield write_table(batch_df, location.path)
        finally:
            staging_dir.remove()

    def _read(self, max_files: int | None) -> DataFrame:
        reader = self._spark.readStream.schema(self.source_schema)
        reader = reader.option("maxFileAge", _MAX_FILE_AGE)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        else:
            reader = reader.option("maxBytesPerTrigger", _MAX_BATCH_BYTES)
        path = self._source.path
        if not self._source.is_folder():
            # The file source only accepts directories and globs, so match the file with a glob.
            parent_dir, separator, filename = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{filename}}}"
        return reader.parquet(path)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset configs. A stream keeps the config it started with."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
