"""Field-level data quality audits.

Raw values repeat heavily, so some audits aggregate by distinct value first and parse each once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidytill import schema
from tidytill.functions.dates import date_layout, parse_date
from tidytill.functions.numbers import percent
from tidytill.functions.text import lookup_key, null_if_missing, squash_whitespace
from tidytill.operators.filters import filter_without_pushdown
from tidytill.operators.joins import lookup_join
from tidytill.operators.profile import summarize_each
from tidytill.plans.cleaning.orders import first_copies
from tidytill.plans.cleaning.parsing import (
    nullify_missing_tokens,
    parse_fields,
    parse_fields_unvalidated,
)
from tidytill.rules import VALID_RANGES, Spellings, Vocabulary

_CHECKED_FIELDS = schema.LABEL_FIELDS + schema.DATE_FIELDS + schema.NUMBER_FIELDS
_AMBIGUOUS_DAY_FIRST_FORMATS = ("d/M/yyyy", "d-M-yyyy")
_MAX_SUGGESTION_DISTANCE = 2


def validation_counts(raw: DataFrame, spellings: Spellings) -> DataFrame:
    """Count missing, unparseable, out-of-range and valid values per label, date or number field."""
    flagged = nullify_missing_tokens(raw, _CHECKED_FIELDS).selectExpr(
        *_CHECKED_FIELDS,
        *(f"{name} IS NULL AS {name}_missing" for name in _CHECKED_FIELDS),
    )

    def build_count_exprs(name: str) -> list[str]:
        missing = f"count_if({name}_missing)"
        too_low = "0L"
        too_high = "0L"
        if name in VALID_RANGES:
            low, high = VALID_RANGES[name]
            too_low = f"count_if({name} < {low})"
            too_high = f"count_if({name} > {high})"
        return [
            f"{missing} AS missing_count",
            f"count(*) - count({name}) - {missing} AS unreadable_count",
            f"{too_low} AS too_low_count",
            f"{too_high} AS too_high_count",
            f"count({name}) - {too_low} - {too_high} AS valid_count",
        ]

    parsed = parse_fields_unvalidated(flagged, _CHECKED_FIELDS, spellings)
    return summarize_each(parsed, _CHECKED_FIELDS, "field_name", build_count_exprs)


def find_unmapped_spellings(raw: DataFrame, label_aliases: DataFrame) -> DataFrame:
    """Find spellings missing from the alias table and suggest labels for close fuzzy matches."""
    spellings = (
        _raw_value_counts(raw, schema.LABEL_FIELDS)
        .groupBy("field_name", lookup_key(F.col("text")).alias("spelling"))
        .agg(F.sum("rows").alias("row_count"))
    )
    known_aliases = label_aliases.withColumnRenamed("spelling", "listed")
    distance = F.levenshtein("spelling", "listed", _MAX_SUGGESTION_DISTANCE)
    is_close = F.expr("distance > 0 AND 2 * distance < length(spelling)")
    return (
        lookup_join(spellings, known_aliases, ["field_name"], spread_by="spelling")
        .withColumn("distance", distance)
        .groupBy("field_name", "spelling", "row_count")
        .agg(
            F.min(F.when(is_close, F.struct("distance", "listed", "label"))).alias(
                "nearest"
            ),
            F.expr(
                "bool_or(spelling IS NULL OR spelling = '' OR spelling <=> listed) AS known"
            ),
        )
        .filter("NOT known")
        .selectExpr(
            "field_name",
            "spelling",
            "row_count",
            "nearest.label AS suggested_label",
            "nearest.distance AS distance",
        )
    )


def date_format_counts(raw: DataFrame) -> DataFrame:
    """Count rows per date field and format, and how many would change if parsed month-first."""
    date_format = (
        F.when(F.isnull("text"), "missing")
        .when(F.isnull("date"), "unreadable")
        .otherwise(date_layout(F.col("text")))
    )
    is_swappable = F.expr("day(date) <= 12 AND day(date) != month(date)")
    is_ambiguous = is_swappable & F.col("layout").isin(*_AMBIGUOUS_DAY_FIRST_FORMATS)
    return (
        _raw_value_counts(raw, schema.DATE_FIELDS)
        .withColumn("text", squash_whitespace(F.col("text")))
        .withColumn("date", parse_date(F.col("text")))
        .withColumn("layout", date_format)
        .groupBy("field_name", "layout")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum(F.when(is_ambiguous, F.col("rows")).otherwise(0)).alias(
                "ambiguous_count"
            ),
        )
    )


def find_city_state_conflicts(raw: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return mismatched city/state pairs with their row and customer counts."""
    parsed = parse_fields(raw, ["customer_id", "city", "state"], vocabulary.spellings)
    locations, expected_state = vocabulary.city_states.look_up(parsed, F.col("city"))
    locations = locations.withColumn("expected_state", expected_state)
    return (
        filter_without_pushdown(locations, F.col("state") != F.col("expected_state"))
        .groupBy("city", "state", "expected_state")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            F.min("seq").alias("first_seq"),
        )
    )


def compute_label_drift(
    raw: DataFrame, history: DataFrame, spellings: Spellings
) -> DataFrame:
    """Compare each field's label distribution between incoming and historical orders."""
    fields = list(schema.TEXT_LABEL_FIELDS)
    incoming = parse_fields(first_copies(raw), fields, spellings)
    combined = incoming.selectExpr(*fields, "true AS incoming").union(
        history.selectExpr(*fields, "false AS incoming")
    )
    field_window = Window.partitionBy("field_name")
    return (
        combined.unpivot("incoming", fields, "field_name", "label")
        .groupBy("field_name", "label")
        .agg(
            F.expr("count(label) FILTER (WHERE incoming) AS incoming_count"),
            F.expr("count(label) FILTER (WHERE NOT incoming) AS history_count"),
        )
        .filter("incoming_count + history_count > 0")
        .withColumns(
            {
                f"{source}_pct": percent(
                    f"{source}_count", F.sum(f"{source}_count").over(field_window)
                )
                for source in ("incoming", "history")
            }
        )
        .withColumn("shift_points", F.col("incoming_pct") - F.col("history_pct"))
    )


def _raw_value_counts(raw: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count ``rows`` per ``field_name`` and raw ``text``; ``text`` is null for missing values."""
    return (
        raw.unpivot([], list(fields), "field_name", "text")
        .groupBy("field_name", "text")
        .agg(F.count("*").alias("rows"))
        .withColumn("text", null_if_missing(F.col("text")))
    )
