"""Tables persisted as numbered batches of Parquet files.

Each batch is a single Spark write to ``<path>/batch=<number>`` and is visible only once committed.
An interrupted job therefore exposes no partial data, batch retries are idempotent, and appending
never rewrites existing data. Concurrent writers to a table are not supported.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidytill.operators.dedup import keep_first
from tidytill.runtime.filesystem import SUCCESS_MARKER_OPTIONS, Location, OwnFolder

_BATCH_COLUMN = "batch"

# Inclusive (first, last) range of the batch IDs stored in one directory.
_BatchRange = tuple[int, int]


class AppendOnlyTable:
    """An append-only Parquet table partitioned by batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._location = Location(spark, path)
        self._schema = schema
        self._listed: list[int] = []

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order.

        The directory listing is cached. Later calls only check from the last known batch onward,
        so the per-batch cost of a long-running job does not grow with the number of batches.
        """
        if not (self._listed and self._folder(self._listed[-1]).is_committed()):
            partitions = (
                name.partition("=") for name in self._location.committed_children()
            )
            self._listed = sorted(
                int(value) for col, _, value in partitions if col == _BATCH_COLUMN
            )
        while self._listed and self._folder(self._listed[-1] + 1).is_committed():
            self._listed.append(self._listed[-1] + 1)
        return list(self._listed)

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        """Append rows as ``batch`` (default: the next batch), unless it is already committed."""
        batch = self.next_batch() if batch is None else batch
        if not self._folder(batch).is_committed():
            self.replace(df, batch)

    def replace(self, df: DataFrame, batch: int) -> None:
        """Write a batch, overwriting it if it already exists."""
        self._write(df, self._folder(batch))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_batches(self.batches()).drop(_BATCH_COLUMN)

    def read_batches(self, batches: Sequence[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` partition column."""
        schema_with_batch = StructType(
            [*self._schema, StructField(_BATCH_COLUMN, LongType())]
        )
        reader = self._spark.read.schema(schema_with_batch)
        if batches:
            reader = reader.option("basePath", self._location.path)
        return reader.parquet(*(self._folder(batch).path for batch in batches))

    def _write(self, df: DataFrame, location: Location) -> None:
        writer = df.select(*self._schema.names).write.options(**SUCCESS_MARKER_OPTIONS)
        writer.parquet(location.path, mode="overwrite")

    def _folder(self, batch: int) -> Location:
        return self._location / f"{_BATCH_COLUMN}={batch}"


class UpsertTable(AppendOnlyTable):
    """A merge-on-read table with one row per key, where later batches supersede earlier rows.

    Keys must be unique within a batch. Batches are stored under ``<path>/_changes`` so that plain
    Parquet readers do not mistake superseded rows for current ones.

    When a read would span more than ``max_folders`` directories, the newest are compacted into one,
    sorted by key. An older directory is included only if it is no larger than all newer ones
    combined, so small batches never trigger a rewrite of a large table. Directories written by this
    instance are deleted one compaction after being superseded; ``replaced_folders`` lists the rest.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        max_folders: int = 16,
    ):
        super().__init__(spark, f"{path}/_changes", schema)
        self._key, self._max_folders = key, max_folders
        self._merged = Location(spark, path) / "_merged"
        self._size = cache(lambda run: self._run_folder(run).size())
        self._runs: list[_BatchRange] = []
        self._written: dict[_BatchRange, OwnFolder | None] = {}

    def append(self, df: DataFrame, batch: int | None = None) -> None:
        if batch is None or batch >= self.next_batch():
            super().append(df, batch)

    def replace(self, df: DataFrame, batch: int) -> None:
        # Compact only earlier batches, because the latest one may still be retried.
        earlier_runs = [run for run in self._live_runs() if run[1] < batch]
        if len(earlier_runs) >= self._max_folders:
            self._merge_newest(earlier_runs)
        self._written.setdefault((batch, batch), self._folder(batch).claim())
        super().replace(df, batch)

    def read(self) -> DataFrame:
        """Return the latest row per key, deduplicating only rows newer than the base run."""
        runs = self._live_runs()
        base_df = self._scan(runs[:1])
        if len(runs) < 2:
            return base_df
        changed_keys = self._scan(runs[1:]).select(F.col(self._key).alias("_changed"))
        unchanged_df = base_df.join(
            changed_keys, F.col(self._key).eqNullSafe(F.col("_changed")), "anti"
        )
        return unchanged_df.unionByName(self._latest(runs[1:]))

    def read_with_replaced(self) -> DataFrame:
        """Scan without deduplicating. Unlike ``read``, this may also return superseded rows."""
        return self._scan(self._live_runs())

    def replaced_folders(self) -> list[str]:
        """Return the directories superseded by compaction, which are safe to archive."""
        all_runs = [(batch, batch) for batch in self.batches()] + self._merged_runs()
        return [
            self._run_folder(run).path
            for run in sorted(set(all_runs) - set(self._live_runs()))
        ]

    def _live_runs(self) -> list[_BatchRange]:
        """Return the fewest runs (stored batch ranges) that cover all batches, oldest first."""
        batches = self.batches()
        if not self._runs or self._runs[-1][1] != max(batches, default=-1):
            live_runs, last_covered_batch = [], -1
            all_runs = [(batch, batch) for batch in batches] + self._merged_runs()
            for first, last in sorted(all_runs, key=lambda run: (run[0], -run[1])):
                if first > last_covered_batch:
                    live_runs.append((first, last))
                    last_covered_batch = last
            self._runs = live_runs
        return self._runs

    def _merged_runs(self) -> list[_BatchRange]:
        return [
            tuple(map(int, name.split("-")))
            for name in self._merged.committed_children()
        ]

    def _merge_newest(self, runs: list[_BatchRange]) -> None:
        for run in set(self._written).difference(self._live_runs()):
            if run[1] <= runs[-1][1] and (obsolete_dir := self._written.pop(run)):
                obsolete_dir.remove()
                self._listed = [
                    batch for batch in self._listed if (batch, batch) != run
                ]

        sizes = [self._size(run) for run in runs]
        merge_count = 2
        while merge_count < len(runs) and sizes[-merge_count - 1] <= sum(
            sizes[-merge_count:]
        ):
            merge_count += 1
        merged_run = runs[-merge_count][0], runs[-1][1]
        self._written[merged_run] = self._run_folder(merged_run).claim()
        # After range partitioning, deduplication needs no extra shuffle and leaves rows sorted.
        self._write(
            self._latest(runs[-merge_count:], by_range=True),
            self._run_folder(merged_run),
        )
        self._runs = []

    def _latest(self, runs: Sequence[_BatchRange], by_range: bool = False) -> DataFrame:
        last_batch = F.regexp_extract("_metadata.file_path", "([0-9]+)/[^/]*$", 1).cast(
            "bigint"
        )
        df = self._scan(runs).withColumn(_BATCH_COLUMN, last_batch)
        df = df.repartitionByRange(self._key) if by_range else df
        return keep_first(df, [self._key], [F.desc(_BATCH_COLUMN)]).drop(_BATCH_COLUMN)

    def _scan(self, runs: Sequence[_BatchRange]) -> DataFrame:
        paths = (self._run_folder(run).path for run in runs)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _run_folder(self, run: _BatchRange) -> Location:
        first, last = run
        return self._folder(last) if first == last else self._merged / f"{first}-{last}"
