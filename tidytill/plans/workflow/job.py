"""End-to-end pipeline from raw orders to reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidytill.plans.analysis.job import run_analysis
from tidytill.plans.cleaning.job import ORDERS_TABLE, run_cleaning
from tidytill.plans.dashboard.job import run_dashboard


def run_all(
    spark: SparkSession,
    raw_path: str,
    output_dir: str,
    lookups_dir: str | None = None,
    date_layouts: Sequence[str] = (),
    force: bool = False,
) -> DataFrame:
    """Run the ``cleaning``, ``analysis`` and ``dashboard`` jobs and return the analysis summary.

    Each job writes to its own subdirectory, and the downstream jobs read the cleaned orders. A
    rerun skips jobs that already completed on their current input unless ``force`` is set.
    """
    root = output_dir.rstrip("/")
    orders_path = f"{root}/cleaning/{ORDERS_TABLE}"
    run_cleaning(
        spark, raw_path, f"{root}/cleaning", lookups_dir, not force, date_layouts
    )
    summary = run_analysis(spark, orders_path, f"{root}/analysis", resume=not force)
    run_dashboard(spark, orders_path, f"{root}/dashboard", resume=not force)
    return summary
