"""Read and write CSV with a header row, quotes escaped by doubling, and multiline fields."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidytill.functions.columns import without_whole_stage_codegen
from tidytill.functions.numbers import plain_text
from tidytill.functions.text import null_if_missing
from tidytill.runtime.filesystem import (
    SUCCESS_MARKER_OPTIONS,
    SUCCESS_MARKER,
    IncompleteInputError,
    Location,
)
from tidytill.runtime.parallelism import shuffle_partitions
from tidytill.runtime.workspace import checkpoint
from tidytill.sources.csv_records import CsvRecords
from tidytill.sources.tables import require_columns

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable in most tools, so limit the size of each output file.
_ROWS_PER_FILE = 1_000_000

# Spark pads part numbers to five digits; beyond that, filenames no longer sort in partition order.
_MAX_PARTS = 100_000


def write_sorted_csv(df: DataFrame, path: str, *sort_cols: Column | str) -> None:
    """Overwrite ``path`` with CSV files that are globally sorted when read in filename order."""
    partition_args = (
        [_MAX_PARTS] if shuffle_partitions(df.sparkSession) > _MAX_PARTS else []
    )
    _write(
        df.repartitionByRange(*partition_args, *sort_cols).sortWithinPartitions(
            *sort_cols
        ),
        path,
    )


def write_summary_csv(df: DataFrame, path: str, *sort_cols: Column | str) -> None:
    """Overwrite ``path`` with a single CSV file. Intended for small, materialized results."""
    coalesced_df = (
        df.coalesce(1).sortWithinPartitions(*sort_cols) if sort_cols else df.coalesce(1)
    )
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    _write(
        coalesced_df.withColumns(
            {name: plain_text(F.col(name)) for name in double_cols}
        ),
        path,
    )


def publish_summary(df: DataFrame, path: str, *sort_cols: Column | str) -> DataFrame:
    """Checkpoint a small result, write it as one CSV sorted by ``sort_cols``, and return it."""
    checkpointed_df = checkpoint(df)
    write_summary_csv(checkpointed_df, path, *sort_cols)
    return checkpointed_df


def _write(df: DataFrame, path: str) -> None:
    # Casting to string preserves any microseconds; a fixed format would truncate or pad them.
    timestamp_cols = [
        name for name, data_type in df.dtypes if data_type == "timestamp_ntz"
    ]
    (
        df.withColumns({name: F.col(name).cast("string") for name in timestamp_cols})
        .write.options(
            **_CSV_OPTIONS,
            **SUCCESS_MARKER_OPTIONS,
            lineSep="\n",
            maxRecordsPerFile=_ROWS_PER_FILE,
        )
        .csv(path, mode="overwrite")
    )


def read_typed_csv(
    spark: SparkSession,
    path: str,
    target_schema: StructType,
    position: str | None = None,
) -> DataFrame:
    """Read a CSV file or committed directory into ``target_schema``, matching columns by name.

    A failed cast raises an error with the file and line number. Missing-value tokens become null.
    If set, ``position`` names a leading column with the 1-based record number in file order.
    """
    location = Location(spark, path).require()
    if location.is_folder() and not location.is_committed():
        raise IncompleteInputError(
            f"{path} has no {SUCCESS_MARKER} file; it is half-written"
        )
    records = CsvRecords.read(spark, path)
    require_columns(records.header, target_schema.names, path)

    def parse_field(field: StructField) -> Column:
        raw_value = F.get("cells", records.header.index(field.name))
        if isinstance(field.dataType, StringType):
            return raw_value
        message = F.lit(f"{field.name} is no {field.dataType.simpleString()}")
        cast_error = F.raise_error(
            F.format_string("%s, line %d: %s", "file", "line", message)
        )
        value = F.coalesce(raw_value.try_cast(field.dataType), cast_error)
        return without_whole_stage_codegen(F.when(raw_value.isNotNull(), value))

    position_cols = [F.col("seq").alias(position)] if position else []
    return records.rows.withColumn(
        "cells", F.transform("cells", null_if_missing)
    ).select(
        *position_cols,
        *(parse_field(field).alias(field.name) for field in target_schema),
    )
