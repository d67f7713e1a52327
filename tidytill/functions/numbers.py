"""Numeric parsing, validation, rounding, binning and formatting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign, digits and an optional fraction; no exponent.
_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"


def first_number(text: Column) -> Column:
    """Extract the first number from a string, ignoring commas: ``Rs. 1,299.50`` gives 1299.5."""
    return F.regexp_substr(F.replace(text, F.lit(",")), F.lit(_NUMBER_PATTERN)).cast(
        "double"
    )


def as_flag(label: Column) -> Column:
    """Cast the exact strings "0" and "1" to integers; any other value becomes null."""
    return F.when(label.isin("0", "1"), label).cast("bigint")


def null_out_of_range(number: Column, low: float, high: float) -> Column:
    """Replace values outside the inclusive range ``[low, high]`` with null."""
    return F.when(number.between(low, high), number)


def round_half_even(number: Column, decimals: int = 2) -> Column:
    """Scale, round half to even and scale back in double precision, matching NumPy.

    Spark's ``bround`` rounds the decimal form instead and differs by a cent on some amounts.
    """
    scale = 10.0**decimals
    return F.rint(number * scale) / scale


def round_to_integer(number: Column) -> Column:
    """Round to the nearest integer, with ties to even."""
    return F.rint(number).cast("bigint")


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Perform integer floor division without converting to double."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or null if ``total`` is 0."""
    return F.try_divide(part, total) * 100


def band_label(value: Column, bands: Sequence[tuple[int, int]]) -> Column:
    """Return the ``low-high`` label of the first inclusive band containing an integer, or null."""
    return F.coalesce(
        *(F.when(value.between(low, high), f"{low}-{high}") for low, high in bands)
    )


def plain_text(number: Column) -> Column:
    """Format a double without the scientific notation Spark uses from ten million up."""
    fixed_point = F.call_function("format_number", number, F.lit("0.0#########"))
    return F.when(F.abs(number) >= 1e7, fixed_point).otherwise(number.cast("string"))


def amount_text(number: Column) -> Column:
    """Display form with thousands separators and two decimals: ``1,234,567.80``."""
    return F.format_number(number, 2)


def percent_text(number: Column) -> Column:
    """Format a percentage for display, e.g. ``6.40%``."""
    return F.concat(amount_text(number), F.lit("%"))
