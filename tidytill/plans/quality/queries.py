"""Data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidytill import schema
from tidytill.plans.cleaning.parsing import nullify_missing_tokens
from tidytill.plans.quality import duplicates, fields, plausibility, resubmissions
from tidytill.runtime.workspace import scratch_path
from tidytill.sources import tables


def field_validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each field's valid values, and its invalid values by reason."""
    raw = tables.read_raw_orders_for_parsing(spark, data_dir)
    return fields.validation_counts(raw, tables.spellings(spark, data_dir))


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spellings missing from the alias table and suggest labels for close fuzzy matches."""
    raw = tables.raw_orders(spark, data_dir)
    return fields.find_unmapped_spellings(raw, tables.label_aliases(spark, data_dir))


def date_layout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats in use and how many dates have an ambiguous day/month order."""
    return fields.date_format_counts(tables.raw_orders(spark, data_dir))


def city_state_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatched city/state pairs. Cleaning does not correct these."""
    raw = tables.raw_orders(spark, data_dir)
    return fields.find_city_state_conflicts(
        raw, tables.read_vocabulary(spark, data_dir)
    )


def label_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare label distributions between the raw orders and the order history."""
    raw = tables.raw_orders(spark, data_dir)
    history = tables.order_history(spark, data_dir)
    return fields.compute_label_drift(raw, history, tables.spellings(spark, data_dir))


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that cleaning rejects to a quarantine table and return the reasons."""
    rejected = duplicates.find_rejected_rows(
        tables.read_raw_orders_for_parsing(spark, data_dir)
    )
    quarantine = tables.write_table(rejected, scratch_path(spark, "quarantine.parquet"))
    return nullify_missing_tokens(quarantine, ["order_id"]).select(
        "seq", "order_id", "reason", "first_seq"
    )


def recoverable_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders lost to keep-first deduplication even though a later duplicate is valid."""
    return duplicates.find_recoverable_orders(tables.raw_orders(spark, data_dir))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fields that conflict between duplicates of an order, ignoring formatting differences."""
    raw = tables.raw_orders(spark, data_dir)
    return duplicates.find_conflicting_fields(raw, tables.spellings(spark, data_dir))


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases submitted more than once, even with different or missing order ids."""
    raw = tables.read_raw_orders_for_parsing(spark, data_dir)
    return resubmissions.find_duplicate_purchases(
        raw, tables.spellings(spark, data_dir)
    )


def price_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that pass the range check but are outliers for their product."""
    return plausibility.find_price_anomalies(tables.raw_orders(spark, data_dir))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report record arrival lag per order month to help decide when a month can be closed."""
    return plausibility.arrival_lag_quantiles(tables.raw_orders(spark, data_dir))


def order_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned orders that violate each cross-column consistency rule."""
    history = tables.order_history(spark, data_dir)
    return plausibility.count_rule_violations(
        history, tables.city_states(spark, data_dir)
    )


def swapped_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order dates whose receipt time suggests that the day and month were swapped."""
    return plausibility.find_swapped_dates(tables.raw_orders(spark, data_dir))
