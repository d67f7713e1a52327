"""Streaming jobs that consume the change feed of new and updated orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidytill import schema
from tidytill.functions.money import from_cents
from tidytill.functions.numbers import percent
from tidytill.operators.outliers import iqr_fences
from tidytill.plans.incremental.totals import (
    IncrementalTotals,
    AggregationSpec,
    revenue_aggregation,
)
from tidytill.sources.batch_table import AppendOnlyTable
from tidytill.sources.tables import write_table
from tidytill.streaming.base import StreamJob

WINDOW_DAYS = 7


class _RunningTotalsStream(StreamJob):
    """Maintains running totals, retracting an order's previous version when it is updated.

    Spark's streaming aggregations do not support retractions, so this uses ``IncrementalTotals``.
    After each micro-batch, ``result`` is also written to ``totals.parquet`` for any Parquet reader.
    """

    source_schema = schema.ORDER_UPDATES

    def __init__(
        self,
        spark: SparkSession,
        source_path: str,
        output_dir: str,
        spec: AggregationSpec,
    ):
        super().__init__(spark, source_path, output_dir)
        self._totals = IncrementalTotals(spark, output_dir, spec)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*self._totals.feed_columns)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._totals.apply(batch_df, batch_id)
        write_table(self.result(), self._path("totals.parquet"))


class RevenueStream(_RunningTotalsStream):
    """Maintains order counts and revenue by month and product category."""

    def __init__(self, spark: SparkSession, source_path: str, output_dir: str):
        spec = revenue_aggregation("order_month", "product_category")
        super().__init__(spark, source_path, output_dir, spec)

    def result(self) -> DataFrame:
        return (
            self._totals.read().withColumn("revenue", from_cents("cents")).drop("cents")
        )


class ReturnRateStream(_RunningTotalsStream):
    """Maintains the return rate per channel over seven-day windows that slide by one day."""

    def __init__(self, spark: SparkSession, source_path: str, output_dir: str):
        window_start_expr = (
            f"explode(sequence(date(order_date) - {WINDOW_DAYS - 1}, date(order_date)))"
        )
        spec = AggregationSpec(
            reads=["order_date", "channel", "returned"],
            groups=["window_start", "channel"],
            sums=["returned_orders"],
            terms=lambda orders_df: orders_df.selectExpr(
                f"{window_start_expr} AS window_start",
                "channel",
                "returned AS returned_orders",
            ),
        )
        super().__init__(spark, source_path, output_dir, spec)

    def result(self) -> DataFrame:
        return_rate = percent("returned_orders", "order_count")
        return self._totals.read().withColumn("return_rate_pct", return_rate)


class OutlierAlertStream(StreamJob):
    """Emits one alert per order version whose net amount exceeds the historical upper IQR fence.

    The fence is persisted on the first run and stays fixed, even if the history changes later.
    Only versions above the fence are kept in state, to deduplicate redelivered updates.
    """

    source_schema = schema.ORDER_UPDATES
    has_growing_state = True

    _REPORTED = ("update_id", "order_id", "customer_id", "updated_at", "net_amount")

    def __init__(
        self, spark: SparkSession, source_path: str, output_dir: str, history: DataFrame
    ):
        super().__init__(spark, source_path, output_dir)
        fence_field = StructField("upper_fence", DoubleType())
        fence_table = AppendOnlyTable(
            spark, self._path("fence"), StructType([fence_field])
        )
        if not fence_table.batches():
            fence_table.append(iqr_fences(history, "net_amount"))
        (self._fence,) = fence_table.read().first() or [None]
        alert_schema = schema.select_schema_fields(
            schema.ORDER_UPDATES, *self._REPORTED
        ).add(fence_field)
        self._alerts = AppendOnlyTable(spark, self._path("alerts"), alert_schema)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            stream_df.select(
                *self._REPORTED, F.lit(self._fence).cast("double").alias("upper_fence")
            )
            .filter("net_amount > upper_fence")
            .dropDuplicates(["update_id"])
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._alerts.replace(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read()
