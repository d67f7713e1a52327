"""Helpers for running vectorized code in Spark tasks on batches of bounded size."""

import io
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidytill.functions.literals import quoted
from tidytill.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    find_run_offsets,
    iter_chunk_slices,
)
from tidytill.llm.texts import Texts
from tidytill.runtime.filesystem import Location
from tidytill.runtime.workspace import scratch_path

# A batch of output rows, as one array or list per column.
Columns = Sequence[np.ndarray | pa.Array | Sequence]
Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 1 << 19

_COUNT_BLOCKS = 1024
_ROW_BATCH_SIZE = 256
_PACKAGE_DIR = Path(__file__).parents[1]
_shipped = weakref.WeakSet()
_shipping_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip, unless it was loaded from an archive."""
    with _shipping_lock:
        if spark.sparkContext in _shipped or not _PACKAGE_DIR.is_dir():
            return
        with zipfile.ZipFile(
            buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED
        ) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        location = Location(
            spark, scratch_path(spark, f"tidytill-{uuid.uuid4().hex}.zip")
        )
        location.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(location.uri)
        _shipped.add(spark.sparkContext)


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping null ids. Null text becomes an empty string."""
    return docs.where("doc_id IS NOT NULL").selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "coalesce(CAST(text AS string), '') AS text"
    )


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: Sequence[str] = ("text",)
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each non-null key.

    Full rows are shuffled only if there are duplicate keys.
    """
    keyed_df = df.where(F.col(key).isNotNull())
    if (
        keyed_df.groupBy(key)
        .agg(F.count("*").alias("copies"))
        .where("copies > 1")
        .count()
        == 0
    ):
        return keyed_df
    row = F.struct(*map(quoted, df.columns))
    return (
        keyed_df.groupBy(key)
        .agg(F.max_by(row, F.struct(*order_by)).alias("row"))
        .select("row.*")
    )


def resolve_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Stream each partition through a function that yields columns in ``schema`` order."""
    ship_library(df.sparkSession)
    arrow_schema = resolve_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (
            to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        schema,
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Like ``map_partitions``, but for row-at-a-time work such as file access."""

    def iter_rows(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), _ROW_BATCH_SIZE):
                chunk = batch[start : start + _ROW_BATCH_SIZE]
                yield from zip(*(column.to_pylist() for column in chunk.columns))

    def process_partition(batches: Batches) -> Iterator[Columns]:
        results = iter(func(iter_rows(batches)))
        while rows := list(islice(results, _ROW_BATCH_SIZE)):
            yield list(zip(*rows))

    return map_partitions(df, process_partition, schema)


def iter_text_chunks(
    batches: Batches, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield rows and their texts in chunks of about ``chunk_bytes``, never splitting a text."""
    for batch in batches:
        # A fixed per-row overhead also bounds the number of empty texts in a chunk.
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 64
        for row_slice in iter_chunk_slices(lengths_to_offsets(sizes), chunk_bytes):
            yield batch[row_slice], Texts.of(batch["text"][row_slice])


def annotate(
    docs: DataFrame,
    func: Callable[[Texts], Columns],
    added_ddl: str,
    keep_cols: Sequence[str],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``keep_cols`` followed by the columns that ``func`` computes from each row's text.

    An added column replaces a passthrough column with the same name.
    """
    added_schema = StructType.fromDDL(added_ddl)
    passthrough = [name for name in keep_cols if name.lower() not in added_schema.names]
    aliases = (
        f"{quoted(name)} AS kept_{n}"
        for n, name in enumerate(passthrough)
        if name != "text"
    )
    input_df = docs.selectExpr("CAST(text AS string) AS text", *aliases)
    source_cols = [
        "text" if name == "text" else f"kept_{n}" for n, name in enumerate(passthrough)
    ]

    def annotate_partition(batches: Batches) -> Iterator[Columns]:
        for chunk, texts in iter_text_chunks(batches, chunk_bytes):
            yield [*(chunk[column] for column in source_cols), *func(texts)]

    schema = StructType(
        [*(input_df.schema[column] for column in source_cols), *added_schema]
    )
    return map_partitions(input_df, annotate_partition, schema).toDF(
        *passthrough, *added_schema.names
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing the group boundary offsets.

    Keys must be non-null integers. The caller must bound the group size.
    """

    def find_group_offsets(rows: pa.RecordBatch) -> np.ndarray:
        return np.unique(
            np.concatenate([find_run_offsets(rows[key].to_numpy()) for key in keys])
        )

    def regroup(batches: Batches) -> Iterator[Columns]:
        pending = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*pending, batch])
            starts = find_group_offsets(rows)[:-1]
            pending = [rows[starts[-1] :]]
            if len(starts) > 1:
                yield from func(rows[: starts[-1]], starts)
        for rows in pending:
            yield from func(rows, find_group_offsets(rows))

    return map_partitions(
        df.repartition(*keys).sortWithinPartitions(*keys), regroup, schema
    )


def compute_histogram(
    docs: DataFrame,
    get_bins: Callable[[Texts], np.ndarray],
    num_bins: int,
    chunk_bytes: int = CHUNK_BYTES,
) -> np.ndarray:
    """Count the occurrences of each bin index returned by ``get_bins`` across all texts.

    Each task builds a partial histogram. These are shuffled in blocks and merged incrementally,
    so neither a task nor the driver ever holds more than one histogram.
    """

    def to_blocks(histogram: np.ndarray) -> Iterator[Columns]:
        bins = np.flatnonzero(histogram)
        block_ids = bins * _COUNT_BLOCKS // num_bins
        offsets = find_run_offsets(block_ids)
        yield block_ids[offsets[:-1]], to_list_array(bins, offsets), to_list_array(
            histogram[bins], offsets
        )

    def count_bins(batches: Batches) -> Iterator[Columns]:
        histogram = np.zeros(num_bins, np.int64)
        for _, texts in iter_text_chunks(batches, chunk_bytes):
            np.add.at(histogram, get_bins(texts), 1)
        return to_blocks(histogram)

    def merge(batches: Iterable[pa.RecordBatch]) -> np.ndarray:
        histogram = np.zeros(num_bins, np.int64)
        for rows in batches:
            np.add.at(
                histogram,
                rows["cells"].flatten().to_numpy(),
                rows["n"].flatten().to_numpy(),
            )
        return histogram

    schema = "block int, cells array<int>, n array<bigint>"
    partial_df = map_partitions(
        docs.selectExpr("CAST(text AS string) AS text"), count_bins, schema
    )
    merged_df = map_partitions(
        partial_df.repartition("block"),
        lambda batches: to_blocks(merge(batches)),
        schema,
    )
    return merge(merged_df.toArrow().to_batches())
