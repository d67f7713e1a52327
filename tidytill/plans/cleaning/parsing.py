"""Parse raw order fields into typed, validated values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill import schema
from tidytill.functions.columns import without_whole_stage_codegen
from tidytill.functions.dates import DATE_FORMATS, parse_date
from tidytill.functions.numbers import as_flag, first_number, null_out_of_range
from tidytill.functions.text import null_if_missing_columns, squash_whitespace
from tidytill.rules import REQUIRED_FIELDS, VALID_RANGES, Spellings

# A row's rejection reason, determined by the first required field that is null.
REASON_IF_NULL = {
    "order_id": "missing_order_id",
    "customer_id": "missing_customer_id",
    "order_date": "bad_order_date",
    "signup_date": "bad_signup_date",
}

_MAX_FUSED_FIELDS = 5


def nullify_missing_tokens(
    raw: DataFrame, fields: Sequence[str] = schema.ORDER_FIELDS
) -> DataFrame:
    """Replace missing-value tokens in ``fields`` with null, leaving other values unchanged."""
    return raw.withColumns(null_if_missing_columns(fields))


def parse_fields_unvalidated(
    raw: DataFrame,
    fields: Sequence[str],
    spellings: Spellings | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Parse ``fields`` into normalized names, canonical labels, dates or numbers.

    Unparseable values become null. Ids are not normalized, and ranges are not checked.
    ``spellings`` is required only for label fields.
    """
    df, exprs = raw, null_if_missing_columns(fields)
    if len(fields) > _MAX_FUSED_FIELDS:
        exprs[fields[0]] = without_whole_stage_codegen(exprs[fields[0]])
    for name, text in exprs.items():
        if name in schema.LABEL_FIELDS:
            df, label = spellings[name].look_up_spelling(df, text)
            exprs[name] = as_flag(label) if name == "returned" else label
        else:
            exprs[name] = read_text(name, text, date_formats)
    return df.withColumns(exprs).drop(*set(df.columns).difference(raw.columns))


def read_text(
    field: str, text: Column, date_formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Parse a field that does not require a dictionary lookup."""
    if field in schema.NAME_FIELDS:
        return squash_whitespace(text)
    if field in schema.DATE_FIELDS:
        return parse_date(squash_whitespace(text), date_formats)
    return first_number(text) if field in schema.NUMBER_FIELDS else text


def parse_fields(
    raw: DataFrame,
    fields: Sequence[str],
    spellings: Spellings | None = None,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Apply ``parse_fields_unvalidated``, then replace out-of-range numbers with null."""
    return nullify_out_of_range(
        parse_fields_unvalidated(raw, fields, spellings, date_formats), fields
    )


def nullify_out_of_range(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Replace out-of-range numbers in ``fields`` with null, without dropping rows."""
    ranges = {name: VALID_RANGES[name] for name in fields if name in VALID_RANGES}
    return df.withColumns(
        {
            name: null_out_of_range(F.col(name), *bounds)
            for name, bounds in ranges.items()
        }
    )


def out_of_range_count() -> Column:
    """Count the out-of-range numbers in a row from ``parse_fields_unvalidated``."""
    out_of_range_flags = (
        f"if({name} NOT BETWEEN {low} AND {high}, 1, 0)"
        for name, (low, high) in VALID_RANGES.items()
    )
    return F.expr(" + ".join(out_of_range_flags))


def has_required_fields() -> Column:
    """Check whether a parsed row has both ids and both dates."""
    return F.expr(" AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS))
