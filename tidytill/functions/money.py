"""Monetary arithmetic in integer cents.

Floating-point sums depend on the order of addition, and therefore on partitioning. Integer sums
do not, which keeps totals exact and ties between them deterministic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidytill.functions.numbers import round_to_integer

CENTS_PER_UNIT = 100


def to_cents(amount_col: str) -> Column:
    """Convert an amount column to integer cents."""
    return round_to_integer(F.col(amount_col) * CENTS_PER_UNIT)


def from_cents(cents: Column | str) -> Column:
    """Convert cents to currency units."""
    return (F.col(cents) if isinstance(cents, str) else cents) / CENTS_PER_UNIT


def sum_cents(amount_col: str, where: Column | None = None) -> Column:
    """Sum an amount column exactly in cents, returning 0 if there are no values."""
    cents = to_cents(amount_col)
    return F.coalesce(F.sum(cents if where is None else F.when(where, cents)), F.lit(0))


def sum_amount(amount_col: str, where: Column | None = None) -> Column:
    """Return the sum in currency units, exact to the cent, or 0 if there are no values."""
    return from_cents(sum_cents(amount_col, where))


def mean_amount(amount_col: str) -> Column:
    """Compute the unrounded mean of an amount column from its exact sum."""
    return F.try_divide(sum_cents(amount_col), F.count(amount_col) * CENTS_PER_UNIT)
