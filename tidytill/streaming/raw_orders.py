"""Streaming jobs over raw order records."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tidytill import schema
from tidytill.operators.impute import Imputer
from tidytill.plans.cleaning.filling import BY_CUSTOMER, BY_PRODUCT, OVERALL
from tidytill.plans.cleaning.parsing import (
    REASON_IF_NULL,
    nullify_missing_tokens,
    has_required_fields,
    parse_fields,
)
from tidytill.rules import Spellings
from tidytill.runtime.parallelism import has_low_parallelism, repartition_across_cores
from tidytill.sources.batch_table import AppendOnlyTable, UpsertTable
from tidytill.streaming.base import StreamJob

LATENESS_THRESHOLD_DAYS = 7


class _ParsingStream(StreamJob):
    """Base class for streaming jobs that parse raw string fields."""

    source_schema = schema.RAW_ORDERS

    def __init__(
        self,
        spark: SparkSession,
        source_path: str,
        output_dir: str,
        spellings: Spellings,
    ):
        super().__init__(spark, source_path, output_dir)
        self._spellings = spellings

    def _spread(self, stream_df: DataFrame) -> DataFrame:
        """Repartition the stream if there are too few source files to use all cores."""
        source_df = self._spark.read.schema(self.source_schema).parquet(
            self._source.path
        )
        if not has_low_parallelism(source_df):
            return stream_df
        return repartition_across_cores(stream_df, "seq", self._source.size())

    def _parse(self, stream_df: DataFrame, fields: Sequence[str]) -> DataFrame:
        return parse_fields(self._spread(stream_df), fields, self._spellings)


class StandardizationStream(_ParsingStream):
    """Parses each record into ``accepted``, or into ``quarantine`` if it lacks an id or a date.

    Quarantined rows also include the rejection ``reason`` and the original record in ``raw``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_path: str,
        output_dir: str,
        spellings: Spellings,
    ):
        super().__init__(spark, source_path, output_dir, spellings)
        self._accepted = AppendOnlyTable(
            spark, self._path("accepted"), schema.PARSED_ORDERS
        )
        quarantine_schema = StructType(list(schema.PARSED_ORDERS)).add(
            "reason", "string"
        )
        self._quarantine = AppendOnlyTable(
            spark,
            self._path("quarantine"),
            quarantine_schema.add("raw", schema.RAW_ORDERS),
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        raw_df = self._spread(stream_df).withColumn("raw", F.struct("*"))
        parsed_df = parse_fields(raw_df, schema.ORDER_FIELDS, self._spellings)
        return parsed_df.withColumn("raw", F.when(~has_required_fields(), F.col("raw")))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        rejection_reason = F.coalesce(
            *(F.when(F.isnull(name), reason) for name, reason in REASON_IF_NULL.items())
        )
        with self._staged(batch_df) as parsed_df:
            self._accepted.append(parsed_df.filter(has_required_fields()), batch_id)
            self._quarantine.append(
                parsed_df.filter(~has_required_fields()).withColumn(
                    "reason", rejection_reason
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        accepted_df, quarantined_df = (
            table.read().select(
                "seq", F.lit(is_accepted).alias("accepted"), *schema.ORDER_FIELDS
            )
            for table, is_accepted in (
                (self._accepted, True),
                (self._quarantine, False),
            )
        )
        return accepted_df.union(quarantined_df)


class DeduplicationStream(StreamJob):
    """Deduplicates by order id, keeping the lowest ``seq`` and counting the records per id.

    ``dropDuplicates`` would keep the first record to arrive, which may not have the lowest ``seq``.
    """

    source_schema = schema.RAW_ORDERS
    has_growing_state = True

    def __init__(self, spark: SparkSession, source_path: str, output_dir: str):
        super().__init__(spark, source_path, output_dir)
        seq, received_at, *fields = schema.RAW_ORDERS
        output_schema = StructType(
            [seq, received_at, StructField("copies", LongType()), *fields]
        )
        self._orders = UpsertTable(
            spark, self._path("first_copies"), output_schema, key="order_id"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            nullify_missing_tokens(stream_df)
            .groupBy("order_id")
            .agg(
                F.min_by(F.struct(*stream_df.columns), "seq").alias("first"),
                F.count("*").alias("copies"),
            )
            .select("first.*", "copies")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._orders.replace(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._orders.read()


class DailyQualityStream(_ParsingStream):
    """Counts rows, missing and invalid cells, and unusable and late rows per day of receipt."""

    def __init__(
        self,
        spark: SparkSession,
        source_path: str,
        output_dir: str,
        spellings: Spellings,
    ):
        super().__init__(spark, source_path, output_dir, spellings)
        output_schema = StructType.fromDDL(
            """received_day date, row_count bigint, missing_cells bigint, invalid_cells bigint,
            unusable_rows bigint, late_rows bigint"""
        )
        self._days = UpsertTable(
            spark, self._path("daily_quality"), output_schema, key="received_day"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        null_count = F.expr(
            " + ".join(f"int({name} IS NULL)" for name in schema.ORDER_FIELDS)
        )
        unparsed_df = nullify_missing_tokens(stream_df).withColumn(
            "missing", null_count
        )
        delay_days = F.datediff("received_at", "order_date")
        return (
            self._parse(unparsed_df, schema.ORDER_FIELDS)
            .groupBy(F.to_date("received_at").alias("received_day"))
            .agg(
                F.count("*").alias("row_count"),
                F.sum("missing").alias("missing_cells"),
                F.sum(null_count - F.col("missing")).alias("invalid_cells"),
                F.count_if(~has_required_fields()).alias("unusable_rows"),
                F.count_if(delay_days > LATENESS_THRESHOLD_DAYS).alias("late_rows"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.replace(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._days.read()


class ImputationStream(_ParsingStream):
    """Imputes missing values from per-customer, per-product, or global order history.

    Historical modes and medians are computed once, when the job is initialized.
    """

    _RULES = (
        replace(BY_CUSTOMER, modes=OVERALL.modes),
        BY_PRODUCT,
        replace(OVERALL, medians=("age", "unit_price")),
    )
    _FILLED = (*OVERALL.modes, "age", "product_category", "unit_price")

    def __init__(
        self,
        spark: SparkSession,
        source_path: str,
        output_dir: str,
        spellings: Spellings,
        history: DataFrame,
    ):
        super().__init__(spark, source_path, output_dir, spellings)
        self._imputer = Imputer(history, self._RULES)
        output_schema = schema.select_schema_fields(
            schema.PARSED_ORDERS, "seq", *self._FILLED
        )
        self._filled = AppendOnlyTable(spark, self._path("filled"), output_schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        fields = ["customer_id", "product_name", *self._FILLED]
        return self._parse(stream_df.select("seq", *fields), fields)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with self._staged(batch_df) as parsed_df:
            self._filled.append(self._imputer.fill(parsed_df, row_id="seq"), batch_id)

    def result(self) -> DataFrame:
        return self._filled.read()


class CustomerProfileStream(_ParsingStream):
    """Maintains each customer's most frequent categorical values and median age.

    Per-customer state holds one count per distinct categorical value and age, so it does not grow
    with the number of orders. Each micro-batch updates state only for the customers it contains.
    """

    has_growing_state = True

    _LABELS = ("city", "customer_tier", "payment_method", "channel")

    def __init__(
        self,
        spark: SparkSession,
        source_path: str,
        output_dir: str,
        spellings: Spellings,
    ):
        super().__init__(spark, source_path, output_dir, spellings)
        categorical_ddl = ", ".join(f"{name} string" for name in self._LABELS)
        output_schema = StructType.fromDDL(
            f"""customer_id string, row_count bigint, last_received_at timestamp_ntz, {categorical_ddl},
            age double"""
        )
        self._profiles = UpsertTable(
            spark, self._path("profiles"), output_schema, key="customer_id"
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        fields = ["customer_id", *self._LABELS, "age"]
        return (
            self._parse(stream_df, fields)
            .dropna(subset="customer_id")
            .groupBy("customer_id")
            .agg(
                F.count("*").alias("row_count"),
                F.max("received_at").alias("last_received_at"),
                *(
                    F.mode(name, deterministic=True).alias(name)
                    for name in self._LABELS
                ),
                F.median("age").alias("age"),
            )
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._profiles.replace(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._profiles.read()
