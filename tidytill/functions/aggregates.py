"""Aggregates with fixed-size buffers, which Spark partially aggregates before the shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax_label(label: str, score_col: str) -> Column:
    """Return the label with the highest score, ignoring nulls. Ties go to the smallest label."""
    return F.expr(
        f"min(named_struct('score', -`{score_col}`, 'label', `{label}`))"
        f" FILTER (WHERE `{label}` IS NOT NULL AND `{score_col}` IS NOT NULL)"
    )["label"]


def safe_corr(x: str, y: str) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if either column is constant.

    Given a constant column, Spark's ``corr`` either raises an error or correlates rounding noise.
    """
    non_null_filter = f"FILTER (WHERE `{x}` IS NOT NULL AND `{y}` IS NOT NULL)"
    has_variance = " AND ".join(
        f"min(`{name}`) {non_null_filter} < max(`{name}`) {non_null_filter}"
        for name in (x, y)
    )
    denominator = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    return F.when(F.expr(has_variance), F.try_divide(F.regr_sxy(y, x), denominator))
