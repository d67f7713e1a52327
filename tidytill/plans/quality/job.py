"""Audit job that produces data quality reports to review before cleaning raw orders.

Outputs:

- ``columns_csv``, ``validation_csv``, ``date_layouts_csv`` and ``state_conflicts_csv``: summaries
- ``quarantine.parquet``: rows that cleaning would reject, with raw values and rejection reason
- ``recoverable.parquet`` and ``conflicts.parquet``: data that keep-first deduplication would lose
"""

from pyspark.sql import DataFrame, SparkSession

from tidytill import schema
from tidytill.operators.profile import profile_text_columns
from tidytill.plans.cleaning.parsing import nullify_missing_tokens
from tidytill.plans.quality import duplicates, fields
from tidytill.sources.job_folder import JobFolder
from tidytill.sources.orders import read_raw_orders
from tidytill.sources.tables import load_vocabulary, write_table


def run_audit(
    spark: SparkSession, raw_path: str, output_dir: str, lookups_dir: str | None = None
) -> DataFrame:
    """Audit raw orders from a table or CSV, write all findings and return the validation counts."""
    output = JobFolder(spark, "audit", output_dir, [raw_path])
    raw = read_raw_orders(spark, raw_path).select("seq", *schema.ORDER_FIELDS)
    vocabulary = load_vocabulary(spark, lookups_dir)
    spellings = vocabulary.spellings
    summaries = {
        "columns": (
            profile_text_columns(nullify_missing_tokens(raw), schema.ORDER_FIELDS),
            ["column_name"],
        ),
        "validation": (fields.validation_counts(raw, spellings), ["field_name"]),
        "date_layouts": (fields.date_format_counts(raw), ["field_name", "layout"]),
        "state_conflicts": (
            fields.find_city_state_conflicts(raw, vocabulary),
            ["city", "state"],
        ),
    }
    with output.writing():
        write_table(duplicates.find_rejected_rows(raw), output / "quarantine.parquet")
        write_table(
            duplicates.find_recoverable_orders(raw), output / "recoverable.parquet"
        )
        write_table(
            duplicates.find_conflicting_fields(raw, spellings),
            output / "conflicts.parquet",
        )
        return output.publish_summaries(summaries)["validation"]
