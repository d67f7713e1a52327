"""Order cleaning pipeline: deduplicate, parse, impute, drop invalid rows and derive amounts."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill import schema
from tidytill.functions.columns import make_unique_names
from tidytill.functions.dates import month_key
from tidytill.functions.literals import quoted
from tidytill.functions.numbers import band_label, round_half_even, round_to_integer
from tidytill.operators.dedup import RepeatedKeys, keep_first
from tidytill.operators.impute import add_source_columns
from tidytill.plans.cleaning.filling import impute_orders
from tidytill.plans.cleaning.parsing import (
    nullify_missing_tokens,
    has_required_fields,
    parse_fields,
)
from tidytill.rules import AGE_BANDS, DEFAULT_VOCABULARY, Vocabulary
from tidytill.runtime.workspace import HIGH_COMPRESSION_CODEC, stage

# Passthrough columns are packed into this struct to avoid name collisions with working columns.
_PASSTHROUGH_COLUMN = "_others"


def clean(
    raw: DataFrame,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    file_order: Sequence[str] = ("seq",),
    within: Sequence[str] = (),
) -> DataFrame:
    """Return analysis-ready orders, one per order id. Extra columns of ``raw`` pass through.

    A passthrough column whose name collides with a cleaned column (case-insensitively) gets
    underscores appended. ``within`` lists grouping columns; each group is cleaned independently.
    """
    return finalize_orders(dedup_and_impute(raw, vocabulary, file_order, within))


def first_copies(
    raw: DataFrame, file_order: Sequence[str] = ("seq",), within: Sequence[str] = ()
) -> DataFrame:
    """Keep the first record per order id, valid or not. Missing ids are treated as one key."""
    return keep_first(
        nullify_missing_tokens(raw, ["order_id"]), [*within, "order_id"], file_order
    )


def find_duplicate_ids(raw: DataFrame, within: Sequence[str] = ()) -> RepeatedKeys:
    """Find order ids that may be duplicated. Missing ids are treated as one key."""
    return RepeatedKeys.of(
        nullify_missing_tokens(raw, ["order_id"]), [*within, "order_id"]
    )


def dedup_and_impute(
    raw: DataFrame,
    vocabulary: Vocabulary,
    file_order: Sequence[str] = ("seq",),
    within: Sequence[str] = (),
    traced: Collection[str] = (),
    repeats: RepeatedKeys | None = None,
) -> DataFrame:
    """Deduplicate, parse and impute orders, adding source columns for the ``traced`` fields.

    Invalid rows are retained because their other values contribute to the imputation statistics.
    Pass ``repeats`` to reuse a precomputed ``find_duplicate_ids`` result for ``raw``.
    """
    used_columns = [*file_order, *within, *schema.ORDER_FIELDS]
    records = nullify_missing_tokens(
        _pack_passthrough_columns(raw, used_columns), ["order_id"]
    )
    deduplicated = (repeats or find_duplicate_ids(raw, within)).keep_first(
        records, file_order
    )
    parsed = parse_fields(
        deduplicated, schema.ORDER_FIELDS, vocabulary.spellings, vocabulary.date_layouts
    )
    parsed = add_source_columns(stage(parsed, "parsed", HIGH_COMPRESSION_CODEC), traced)
    return impute_orders(parsed, vocabulary.city_states, "order_id", within)


def _pack_passthrough_columns(raw: DataFrame, used_columns: Sequence[str]) -> DataFrame:
    passthrough = [name for name in raw.columns if name not in used_columns]
    renames = zip(
        passthrough,
        make_unique_names(passthrough, [*used_columns, *schema.CLEAN_COLUMNS]),
        strict=True,
    )
    fields = ", ".join(f"{quoted(name)} AS {quoted(alias)}" for name, alias in renames)
    return (
        raw.select(*used_columns, F.expr(f"struct({fields}) AS {_PASSTHROUGH_COLUMN}"))
        if passthrough
        else raw
    )


def finalize_orders(imputed: DataFrame) -> DataFrame:
    """Drop rows missing required fields, add derived columns and put the cleaned columns first."""
    orders = derive_values(imputed.filter(has_required_fields()))
    extra_columns = orders.drop(*schema.CLEAN_COLUMNS).columns
    return orders.withColumn("order_month", month_key("order_date")).select(
        *schema.CLEAN_COLUMNS,
        *(
            f"{name}.*" if name == _PASSTHROUGH_COLUMN else name
            for name in extra_columns
        ),
    )


def derive_values(df: DataFrame) -> DataFrame:
    """Round the five numeric fields, then derive the amounts and age group from them."""
    rounded = df.withColumns(
        {
            "age": round_to_integer(F.col("age")),
            "quantity": round_to_integer(F.col("quantity")),
            "unit_price": round_half_even(F.col("unit_price")),
            "discount_pct": round_half_even(F.col("discount_pct")),
            "rating": round_half_even(F.col("rating"), decimals=1),
        }
    )
    return rounded.withColumns(derived_columns())


def derived_columns() -> dict[str, Column]:
    """Build the expressions for the order amounts and age group.

    Each amount is rounded to the cent before it is used to compute the next, as on a receipt.
    """
    gross = round_half_even(F.col("quantity") * F.col("unit_price"))
    discount = round_half_even(gross * F.col("discount_pct") / 100)
    return {
        "gross_amount": gross,
        "discount_amount": discount,
        "net_amount": round_half_even(gross - discount),
        "age_group": band_label(F.col("age"), AGE_BANDS),
    }
