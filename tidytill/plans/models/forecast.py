"""Monthly revenue forecasts from per-category linear trends and shared multiplicative seasonality.

Pooling seasonality across categories removes most of its noise, since each category has only one
observation per calendar month per year.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.functions.dates import month_index_to_key
from tidytill.functions.literals import constant
from tidytill.functions.money import from_cents
from tidytill.plans.analysis.trends import MonthlyRevenue

BACKTEST_MONTHS = 3
HORIZON_MONTHS = 6

_MONTHS_PER_YEAR = 12
_BACKFIT_ITERATIONS = 10


def category_forecast(orders: DataFrame) -> DataFrame:
    """Forecast six months of revenue per category, with actuals to backtest the first three."""
    monthly = MonthlyRevenue(orders)
    last_train_month = monthly.last - BACKTEST_MONTHS
    train = monthly.series(until=last_train_month)

    totals = train.groupBy("month").agg(F.sum("cents")).collect()
    seasonality = constant(seasonal_factors(dict(totals)), "array<double>")[
        F.col("month") % _MONTHS_PER_YEAR
    ]
    adjusted = F.try_divide("cents", seasonality)
    month_offset = F.col("month") - last_train_month
    trends = train.groupBy("product_category").agg(
        F.coalesce(F.regr_intercept(adjusted, month_offset), F.avg(adjusted)).alias(
            "level"
        ),
        F.zeroifnull(F.regr_slope(adjusted, month_offset)).alias("slope"),
    )

    forecast = F.greatest(
        F.rint(F.expr("level + slope * horizon") * seasonality), F.lit(0.0)
    )
    return (
        trends.withColumn("horizon", F.expr(f"explode(sequence(1, {HORIZON_MONTHS}))"))
        .withColumn("month", last_train_month + F.col("horizon"))
        .join(monthly.series(until=monthly.last), ["product_category", "month"], "left")
        .select(
            "product_category",
            "horizon",
            month_index_to_key(F.col("month")).alias("order_month"),
            from_cents("cents").alias("actual_revenue"),
            from_cents(forecast).alias("forecast_revenue"),
        )
    )


def seasonal_factors(totals: dict[int, int]) -> list[float]:
    """Estimate a multiplicative factor per calendar month from a monthly series with no gaps.

    Trend and seasonality are fitted alternately so a strong year end is not mistaken for growth.
    With a year of data or less, the two cannot be separated and every factor is 1.
    """
    factors = np.ones(_MONTHS_PER_YEAR)
    if len(totals) <= _MONTHS_PER_YEAR:
        return factors.tolist()
    months = np.array(sorted(totals))
    revenue = np.array([totals[month] for month in months], dtype=float)
    month_of_year = months % _MONTHS_PER_YEAR
    design_matrix = np.column_stack([np.ones(len(months)), months - months[0]])
    for _ in range(_BACKFIT_ITERATIONS):
        coefficients = np.linalg.lstsq(
            design_matrix * factors[month_of_year, None], revenue, rcond=None
        )[0]
        expected = np.bincount(
            month_of_year, np.maximum(design_matrix @ coefficients, 0)
        )
        factors = np.divide(
            np.bincount(month_of_year, revenue),
            expected,
            out=np.ones(_MONTHS_PER_YEAR),
            where=expected > 0,
        )
    return factors.tolist()
