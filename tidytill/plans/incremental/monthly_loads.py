"""Clean each monthly load independently and append it to a single table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidytill import schema
from tidytill.functions.dates import month_key
from tidytill.functions.literals import create_literal_df
from tidytill.operators.dedup import keep_first
from tidytill.plans.cleaning.orders import clean
from tidytill.rules import Vocabulary
from tidytill.sources.batch_table import AppendOnlyTable

_COMPLETED_LOADS_SCHEMA = (
    StructType().add("load_month", "string").add("raw_rows", "long")
)
_LOADED_ORDERS_SCHEMA = StructType(
    [*schema.CLEAN_ORDERS, _COMPLETED_LOADS_SCHEMA["load_month"]]
)


class MonthlyLoads:
    """Cleaned orders tagged with their ``load_month``, and a log of completed loads.

    A load is all raw rows received in one calendar month. Each order is stored from the earliest
    load in which it passes cleaning and is never updated. A month that receives more rows after
    being loaded becomes pending again, so running mid-month does not lose data.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._orders = AppendOnlyTable(spark, f"{path}/orders", _LOADED_ORDERS_SCHEMA)
        self._finished = AppendOnlyTable(
            spark, f"{path}/finished_loads", _COMPLETED_LOADS_SCHEMA
        )

    def catch_up(
        self, raw: DataFrame, vocabulary: Vocabulary, loads_per_batch: int = 36
    ) -> list[str]:
        """Clean and append pending loads, oldest first, and return their months.

        Loads are cleaned in batches, with the month included in every key, so a multi-year backfill
        batch takes no more passes than one month. An interruption loses at most one batch of work.
        """
        raw = raw.withColumn("load_month", month_key("received_at"))
        row_counts = raw.groupBy("load_month").agg(F.count("*").alias("raw_rows"))
        pending_loads = sorted(row_counts.subtract(self._finished.read()).collect())
        for start in range(0, len(pending_loads), loads_per_batch):
            batch_loads = pending_loads[start : start + loads_per_batch]
            self._append(raw, vocabulary, [load.load_month for load in batch_loads])
            records = [load.asDict() for load in batch_loads]
            self._finished.append(
                create_literal_df(self._spark, records, _COMPLETED_LOADS_SCHEMA.toDDL())
            )
        return [load.load_month for load in pending_loads]

    def read(self) -> DataFrame:
        return self._orders.read()

    def _append(
        self, raw: DataFrame, vocabulary: Vocabulary, months: Sequence[str]
    ) -> None:
        # Filter directly on the timestamp so predicate pushdown can skip files of completed loads.
        filtered = raw.filter(
            F.col("received_at") >= F.lit(months[0]).cast("timestamp_ntz")
        )
        cleaned = clean(
            filtered.filter(F.col("load_month").isin(*months)),
            vocabulary,
            within=["load_month"],
        )
        # The anti join also makes retries idempotent if a run fails before marking loads complete.
        deduplicated = keep_first(cleaned, ["order_id"], ["load_month"])
        self._orders.append(deduplicated.join(self.read(), "order_id", "anti"))
