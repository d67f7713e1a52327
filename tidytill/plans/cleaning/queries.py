"""End-to-end and single-step cleaning queries over the tables in a data directory.

Queries that run a job write its outputs to a scratch directory; use ``job`` to choose the path.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidytill import schema
from tidytill.functions.dates import month_key
from tidytill.functions.text import lower_case
from tidytill.operators import dedup
from tidytill.operators.impute import (
    GroupStatisticRule,
    impute_missing,
    output_source_columns,
)
from tidytill.plans.cleaning import fill_audit, filling, orders, parsing, recleaning
from tidytill.runtime.workspace import scratch_path, stage
from tidytill.sources import csv_files, tables


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count imputed cells per field and imputation method."""
    raw = tables.raw_orders(spark, data_dir)
    return fill_audit.count_imputations_by_method(
        raw, tables.read_vocabulary(spark, data_dir)
    )


def imputed_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of monthly revenue that relies on an imputed quantity, price or discount."""
    raw = tables.raw_orders(spark, data_dir)
    return fill_audit.imputed_revenue_by_month(
        raw, tables.read_vocabulary(spark, data_dir)
    )


def imputation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each imputation method's accuracy on held-out known values."""
    raw = tables.raw_orders(spark, data_dir)
    return fill_audit.evaluate_imputation(raw, tables.read_vocabulary(spark, data_dir))


def reclean_with_new_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published values that would change if the suggested aliases were accepted."""
    raw_path = tables.table_path(data_dir, "raw_orders")
    return recleaning.run_recleaning(
        spark, raw_path, data_dir, scratch_path(spark, "recleaning")
    )


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate identical raw records, keeping the first with its occurrence count."""
    records = parsing.nullify_missing_tokens(tables.raw_orders(spark, data_dir))
    return dedup.dedup_rows(records, schema.ORDER_FIELDS, "seq")


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first raw record per order id, with counts of its copies and distinct versions."""
    records = parsing.nullify_missing_tokens(tables.raw_orders(spark, data_dir))
    return dedup.dedup_by_key(records, "order_id", schema.ORDER_FIELDS, "seq")


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in customer and product names and add lowercase lookup keys."""
    return _load_parsed_fields(spark, data_dir, schema.NAME_FIELDS).withColumns(
        {
            "customer_key": lower_case(F.col("customer_name")),
            "product_key": lower_case(F.col("product_name")),
        }
    )


def canonicalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map label fields to their canonical labels and the return flag to 1 or 0."""
    return _load_parsed_fields(spark, data_dir, schema.LABEL_FIELDS)


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format signup and order dates and add the order month."""
    dates = _load_parsed_fields(spark, data_dir, schema.DATE_FIELDS)
    return dates.withColumn("order_month", month_key("order_date"))


def parse_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five numeric fields, then count and nullify each row's out-of-range values."""
    raw = tables.raw_orders(spark, data_dir).select("seq", *schema.NUMBER_FIELDS)
    parsed = parsing.parse_fields_unvalidated(raw, schema.NUMBER_FIELDS)
    with_counts = parsed.withColumn("out_of_range", parsing.out_of_range_count())
    return parsing.nullify_out_of_range(with_counts, schema.NUMBER_FIELDS)


def derive_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's rounded numbers, amounts and age group, without imputation."""
    return orders.derive_values(
        _load_parsed_fields(spark, data_dir, schema.NUMBER_FIELDS)
    )


def impute_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw record's city and state after imputation, with the source of each value."""
    parsed = _staged(spark, data_dir, ["customer_id", "city", "state"])
    imputed = filling.impute_city_and_state(
        parsed, tables.city_states(spark, data_dir), "seq"
    )
    return imputed.select(
        "seq", "city", "state", *output_source_columns(["city", "state"])
    )


def impute_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with the per-customer mode, or the per-product mode for categories."""
    rules = [
        replace(rule, medians=()) for rule in (filling.BY_CUSTOMER, filling.BY_PRODUCT)
    ]
    return _filled(spark, data_dir, rules, ["customer_name", *schema.LABEL_FIELDS])


def impute_group_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric fields with the exact median per customer, product, category or channel."""
    group_rules = (
        filling.BY_CUSTOMER,
        filling.BY_PRODUCT,
        filling.BY_CATEGORY,
        filling.BY_CHANNEL,
    )
    median_rules = [replace(rule, modes=()) for rule in group_rules]
    return _filled(spark, data_dir, median_rules, schema.NUMBER_FIELDS)


def impute_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values with table-wide modes and medians; the return flag defaults to 0."""
    fields = [*filling.OVERALL.modes, *filling.OVERALL.medians, "returned"]
    parsed = _staged(spark, data_dir, fields)
    return impute_missing(parsed, [filling.OVERALL, filling.NOT_RETURNED], "seq")


def impute_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated records after all imputation, unrounded, with each value's source."""
    raw = tables.raw_orders(spark, data_dir)
    fields = filling.IMPUTED_FIELDS
    imputed = orders.dedup_and_impute(
        raw, tables.read_vocabulary(spark, data_dir), traced=fields
    )
    return imputed.select("seq", "order_id", *fields, *output_source_columns(fields))


def _load_parsed_fields(
    spark: SparkSession, data_dir: str, fields: Sequence[str]
) -> DataFrame:
    """Load ``seq`` and the parsed ``fields`` for every raw record."""
    has_labels = any(name in schema.LABEL_FIELDS for name in fields)
    spellings = tables.spellings(spark, data_dir) if has_labels else None
    raw = tables.raw_orders(spark, data_dir).select("seq", *fields)
    return parsing.parse_fields(raw, fields, spellings)


def _staged(spark: SparkSession, data_dir: str, fields: Sequence[str]) -> DataFrame:
    """Load the same data as ``_load_parsed_fields``, staged for reuse across imputation passes."""
    raw = tables.read_raw_orders_for_parsing(spark, data_dir).select("seq", *fields)
    return stage(
        parsing.parse_fields(raw, fields, tables.spellings(spark, data_dir)), "parsed"
    )


def _filled(
    spark: SparkSession,
    data_dir: str,
    rules: Sequence[GroupStatisticRule],
    fields: Sequence[str],
) -> DataFrame:
    parsed = _staged(spark, data_dir, [*(rule.by for rule in rules), *fields])
    return impute_missing(parsed, rules, "seq").select("seq", *fields)
