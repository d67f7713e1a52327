"""Run a streaming job by name, given a source path and an output directory."""

from pyspark.sql import DataFrame, SparkSession

from tidytill.runtime.filesystem import InputError
from tidytill.sources.orders import read_clean_orders
from tidytill.sources.tables import load_vocabulary
from tidytill.streaming import order_updates, raw_orders

# Job name -> (job class, inputs required in addition to the source path and output directory).
STREAM_JOBS = {
    "standardize": (raw_orders.StandardizationStream, ["spellings"]),
    "first-copies": (raw_orders.DeduplicationStream, []),
    "daily-quality": (raw_orders.DailyQualityStream, ["spellings"]),
    "fill": (raw_orders.ImputationStream, ["spellings", "history"]),
    "profiles": (raw_orders.CustomerProfileStream, ["spellings"]),
    "revenue": (order_updates.RevenueStream, []),
    "return-rates": (order_updates.ReturnRateStream, []),
    "alerts": (order_updates.OutlierAlertStream, ["history"]),
}


def run_stream(
    spark: SparkSession,
    stream: str,
    source_path: str,
    output_dir: str,
    history_path: str | None = None,
    lookups_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Run the named streaming job once, or every ``interval`` until it is stopped."""
    job_class, required_inputs = STREAM_JOBS[stream]
    inputs = {}
    if "spellings" in required_inputs:
        inputs["spellings"] = load_vocabulary(spark, lookups_dir).spellings
    if "history" in required_inputs:
        if history_path is None:
            raise InputError(f"The {stream} stream needs the path of the order history")
        inputs["history"] = read_clean_orders(spark, history_path)
    job = job_class(spark, source_path, output_dir, **inputs)
    job.start(interval).awaitTermination()
    return job.result()
