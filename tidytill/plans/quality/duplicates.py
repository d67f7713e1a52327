"""Audits of the data dropped by deduplication and required-field checks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill import schema
from tidytill.functions.text import null_if_missing, null_if_missing_columns, row_digest
from tidytill.operators.filters import filter_without_pushdown
from tidytill.operators.joins import lookup_join
from tidytill.plans.cleaning.parsing import (
    REASON_IF_NULL,
    has_required_fields,
    parse_fields,
    read_text,
)
from tidytill.rules import REQUIRED_FIELDS, Spellings
from tidytill.runtime.workspace import stage


def find_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning rejects, unchanged, with the first applicable ``reason``.

    ``first_seq`` identifies the first row with the same order id. Duplicates are detected by id
    first, so only those rows need a field-by-field comparison.
    """
    raw_cols = null_if_missing_columns(schema.ORDER_FIELDS)
    errors = (
        F.when(read_text(n, raw_cols[n]).isNull(), code)
        for n, code in REASON_IF_NULL.items()
    )
    # The empty string is itself a missing-value token, so it is a safe join key for null ids.
    df = raw.withColumn("id_key", F.coalesce(raw_cols["order_id"], F.lit("")))
    df = lookup_join(
        df, _first_seq_per_duplicate_key(df, "id_key", "first_seq"), ["id_key"], "seq"
    )
    df = df.drop("id_key").withColumn("fault", F.coalesce(*errors))
    has_duplicate_id = F.isnotnull("first_seq")
    candidates = stage(
        filter_without_pushdown(df, has_duplicate_id | F.isnotnull("fault")), "suspects"
    )

    candidates = candidates.withColumn(
        "digest", F.when(has_duplicate_id, row_digest(raw_cols.values()))
    )
    identical = _first_seq_per_duplicate_key(
        candidates.filter(has_duplicate_id), "digest", "first_identical"
    )
    reason = (
        F.when(F.col("seq") > F.col("first_identical"), "duplicate_row")
        .when(F.col("seq") > F.col("first_seq"), "duplicate_order_id")
        .otherwise(F.col("fault"))
    )
    return (
        lookup_join(candidates, identical, ["digest"], "seq")
        .withColumns({"reason": reason, "first_seq": F.coalesce("first_seq", "seq")})
        .filter("reason IS NOT NULL")
        .select("reason", "first_seq", *raw.columns)
    )


def find_recoverable_orders(raw: DataFrame) -> DataFrame:
    """Return the first valid duplicate of each order whose first row lacks a required field."""
    record = F.struct(
        F.col("seq").alias("usable_seq"), "customer_id", "signup_date", "order_date"
    )
    return (
        parse_fields(_get_duplicate_order_rows(raw), REQUIRED_FIELDS)
        .groupBy("order_id")
        .agg(
            F.min("seq").alias("first_seq"),
            F.min(F.when(has_required_fields(), record)).alias("usable"),
        )
        .select("order_id", "first_seq", "usable.*")
        .filter("usable_seq > first_seq")
    )


def find_conflicting_fields(raw: DataFrame, spellings: Spellings) -> DataFrame:
    """Find the fields whose parsed values differ between duplicates of an order."""
    fields = [name for name in schema.ORDER_FIELDS if name != "order_id"]
    key_cols = ["order_id", "field_name"]
    distinct_values = stage(
        parse_fields(_get_duplicate_order_rows(raw), fields, spellings)
        .selectExpr(
            "order_id",
            "seq",
            *(f"string({_comparison_expr(n)}) AS {n}" for n in fields),
        )
        .unpivot(["order_id", "seq"], fields, "field_name", "value")
        .filter("value IS NOT NULL")
        .groupBy(*key_cols, "value")
        .agg(F.min("seq").alias("seq"))
        .drop("value"),
        "values",
    )
    conflicts = (
        distinct_values.groupBy(*key_cols)
        .agg(F.count("*").alias("value_count"), F.min("seq").alias("first_seq"))
        .filter("value_count > 1")
    )
    return (
        lookup_join(distinct_values, conflicts, key_cols, spread_by="seq", how="inner")
        .filter("seq > first_seq")
        .groupBy(*conflicts.columns)
        .agg(F.min("seq").alias("conflict_seq"))
    )


def _comparison_expr(name: str) -> str:
    """Return SQL for a field, adding zero to numbers so -0.0 and 0.0 cast to the same string."""
    return f"{name} + 0D" if name in schema.NUMBER_FIELDS else name


def _first_seq_per_duplicate_key(
    df: DataFrame, key_col: str, output_col: str
) -> DataFrame:
    """Return each duplicated key with its minimum ``seq``."""
    return (
        df.groupBy(key_col)
        .agg(F.min("seq").alias(output_col), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )


def _get_duplicate_order_rows(raw: DataFrame) -> DataFrame:
    """Return rows with a duplicated order id, using only the id to avoid parsing unique orders."""
    df = raw.filter(null_if_missing(F.col("order_id")).isNotNull())
    duplicate_ids = _first_seq_per_duplicate_key(df, "order_id", "first_seq").select(
        "order_id"
    )
    return lookup_join(df, duplicate_ids, ["order_id"], "seq", how="left_semi")
