"""End-to-end workflow over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidytill.plans.workflow.job import run_all
from tidytill.runtime.workspace import scratch_path
from tidytill.sources.tables import table_path


def raw_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean, analyse and chart raw orders in a scratch directory; return the analysis summary."""
    raw_path = table_path(data_dir, "raw_orders")
    return run_all(spark, raw_path, scratch_path(spark, "reports"), data_dir)
