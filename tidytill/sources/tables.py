"""Read and write the Parquet tables stored at ``<data_dir>/<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidytill import schema
from tidytill.operators.dictionary import (
    INLINE_LIMIT,
    Dictionary,
    InlineDictionary,
    JoinedDictionary,
)
from tidytill.rules import DEFAULT_VOCABULARY, Spellings, Vocabulary
from tidytill.runtime.filesystem import IncompleteInputError, InputError, Location
from tidytill.runtime.parallelism import (
    run_concurrently,
    has_low_parallelism,
    repartition_across_cores,
)

LOOKUP_TABLES = ("label_aliases", "city_states")


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def is_parquet_path(path: str) -> bool:
    """Return whether a file or directory path has a ``.parquet`` extension."""
    return path.rstrip("/").endswith(".parquet")


def require_columns(
    actual_cols: Sequence[str], required_cols: Sequence[str], path: str
) -> None:
    """Raise ``InputError`` listing any required columns missing from the input."""
    if missing_cols := [name for name in required_cols if name not in actual_cols]:
        raise InputError(f"{path} lacks the columns {', '.join(missing_cols)}")


def read_parquet(
    spark: SparkSession, path: str, required_cols: Sequence[str]
) -> DataFrame:
    """Read a Parquet path, validating that it exists, is complete and has ``required_cols``."""
    location = Location(spark, path).require()
    if location.is_folder() and (location / "_temporary").exists():
        raise IncompleteInputError(f"{path} is still being written")
    df = spark.read.parquet(path)
    require_columns(df.columns, required_cols, path)
    return df


def read_table(spark: SparkSession, path: str, target_schema: StructType) -> DataFrame:
    """Read a Parquet table, selecting and casting columns to match ``target_schema``."""
    return read_parquet(spark, path, target_schema.names).selectExpr(
        *(
            f"CAST({c.name} AS {c.dataType.simpleString()}) AS {c.name}"
            for c in target_schema
        )
    )


def write_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Overwrite a Parquet directory and return a DataFrame backed by the written files."""
    df.write.parquet(path, mode="overwrite", compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw orders: ``seq``, ``received_at`` and the order fields as unparsed strings."""
    return read_table(spark, table_path(data_dir, "raw_orders"), schema.RAW_ORDERS)


def read_raw_orders_for_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``raw_orders``, repartitioning if the scan has low parallelism.

    Intended for jobs that parse every row before their first shuffle.
    """
    raw_df = raw_orders(spark, data_dir)
    if not has_low_parallelism(raw_df):
        return raw_df
    return repartition_across_cores(
        raw_df, "seq", Location(spark, table_path(data_dir, "raw_orders")).size()
    )


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cleaned order history, with one row per order."""
    return read_table(spark, table_path(data_dir, "order_history"), schema.CLEAN_ORDERS)


def order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of full order versions, with ``update_id`` and ``updated_at``."""
    return read_table(
        spark, table_path(data_dir, "order_updates"), schema.ORDER_UPDATES
    )


def label_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the mapping from ``field_name`` and lowercase ``spelling`` to canonical ``label``."""
    return _read_lookup_table(
        spark, data_dir, "label_aliases", ["field_name", "spelling", "label"]
    )


def spellings(spark: SparkSession, data_dir: str) -> Spellings:
    """Load the ``label_aliases`` table as one dictionary per label field."""
    return collect_label_aliases(label_aliases(spark, data_dir))


def collect_label_aliases(aliases_df: DataFrame) -> Spellings:
    """Build one dictionary per label field from a DataFrame with the ``label_aliases`` schema."""
    rows = aliases_df.take(INLINE_LIMIT + 1)

    def build_dictionary(name: str) -> Dictionary:
        if len(rows) > INLINE_LIMIT:
            return JoinedDictionary(
                aliases_df.filter(F.col("field_name") == name).drop("field_name")
            )
        return InlineDictionary(
            {row.spelling: row.label for row in rows if row.field_name == name}
        )

    return {name: build_dictionary(name) for name in schema.LABEL_FIELDS}


def city_states(spark: SparkSession, data_dir: str) -> Dictionary:
    """Load the ``city_states`` table as a city-to-state dictionary."""
    df = _read_lookup_table(spark, data_dir, "city_states", ["city", "state"])
    rows = df.take(INLINE_LIMIT + 1)
    return (
        JoinedDictionary(df)
        if len(rows) > INLINE_LIMIT
        else InlineDictionary(dict(rows))
    )


def read_vocabulary(spark: SparkSession, data_dir: str) -> Vocabulary:
    """Load the ``label_aliases`` and ``city_states`` lookup tables concurrently."""
    return Vocabulary(
        *run_concurrently(
            spark,
            lambda: spellings(spark, data_dir),
            lambda: city_states(spark, data_dir),
        )
    )


def load_vocabulary(spark: SparkSession, lookups_dir: str | None) -> Vocabulary:
    """Load the lookup tables from ``lookups_dir`` if given, or return the built-in defaults."""
    return read_vocabulary(spark, lookups_dir) if lookups_dir else DEFAULT_VOCABULARY


def _read_lookup_table(
    spark: SparkSession, data_dir: str, name: str, columns: list[str]
) -> DataFrame:
    return (
        read_parquet(spark, table_path(data_dir, name), columns)
        .select(*columns)
        .dropna()
    )
