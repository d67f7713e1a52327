"""Plausibility checks for values that are individually valid but mutually inconsistent."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.functions.dates import month_key, parse_date
from tidytill.functions.text import squash_whitespace
from tidytill.operators.dictionary import Dictionary
from tidytill.operators.filters import filter_without_pushdown
from tidytill.operators.joins import lookup_join
from tidytill.operators.profile import summarize_each
from tidytill.operators.quantiles import exact_quantiles
from tidytill.operators.typical import typical_values
from tidytill.plans.cleaning.orders import derived_columns, first_copies
from tidytill.plans.cleaning.parsing import parse_fields
from tidytill.runtime.workspace import checkpoint, stage

# Scale factor and outlier threshold for the Iglewicz-Hoaglin modified z-score.
_MAD_SCALE = 0.6745
_MODIFIED_Z_THRESHOLD = 3.5

# Minimum MAD as a fraction of the median. Without it, any change to a stable price is an outlier.
_MIN_SPREAD = 0.1

_MONTH_FIRST_FORMATS = ("M/d/yyyy", "M-d-yyyy")
_LAG_QUANTILES = {
    "median_days": 0.5,
    "p90_days": 0.9,
    "p99_days": 0.99,
    "max_days": 1.0,
}


def find_price_anomalies(raw: DataFrame) -> DataFrame:
    """Find per-product price outliers in deduplicated orders by median absolute deviation (MAD)."""
    key_cols = ["product_name"]
    fields = ["product_name", "unit_price"]

    def with_median(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
        medians = typical_values(df, key_cols, medians=[input_col]).withColumnRenamed(
            input_col, output_col
        )
        return lookup_join(df, medians, key_cols, spread_by="seq", how="inner")

    parsed = parse_fields(first_copies(raw), fields).select("seq", "order_id", *fields)
    prices = with_median(stage(parsed, "prices"), "unit_price", "median_price")
    deviation = F.col("unit_price") - F.col("median_price")
    spread = F.greatest("usual_distance", _MIN_SPREAD * F.col("median_price"))
    z_score = _MAD_SCALE * deviation / spread
    return (
        with_median(
            prices.withColumn("distance", F.abs(deviation)),
            "distance",
            "usual_distance",
        )
        .filter(F.abs(z_score) > _MODIFIED_Z_THRESHOLD)
        .select(*parsed.columns, "median_price", z_score.alias("score"))
    )


def arrival_lag_quantiles(raw: DataFrame) -> DataFrame:
    """Compute exact quantiles of the lag in days from order date to receipt, per order month."""
    lags = checkpoint(
        parse_fields(raw, ["order_date"])
        .groupBy(
            month_key("order_date").alias("order_month"),
            F.datediff("received_at", "order_date").alias("days"),
        )
        .count()
    )
    quantiles = exact_quantiles(
        lags, ["days"], list(_LAG_QUANTILES.values()), ["order_month"], weight="count"
    )
    return quantiles.select(
        "order_month",
        F.col("value_count").alias("row_count"),
        *(
            F.col("values")[index].alias(name)
            for index, name in enumerate(_LAG_QUANTILES)
        ),
    )


def find_swapped_dates(raw: DataFrame) -> DataFrame:
    """Find records whose order date was parsed day-first but was likely written month-first.

    Records usually arrive soon after the order and never before it. The month-first date is
    suggested if it is on or before ``received_at`` and the day-first date is either after
    ``received_at`` or earlier than the month-first date.
    """
    parsed = parse_fields(
        raw.withColumn("order_date_text", F.col("order_date")), ["order_date"]
    )
    month_first = parse_date(
        squash_whitespace(F.col("order_date_text")), _MONTH_FIRST_FORMATS
    )
    candidates = parsed.select(
        "seq",
        "received_at",
        "order_date_text",
        "order_date",
        month_first.alias("suggested_date"),
    )
    is_likely_swapped = F.expr("""suggested_date <= received_at
        AND (order_date > received_at OR order_date < suggested_date)""")
    return filter_without_pushdown(candidates, is_likely_swapped)


def count_rule_violations(orders: DataFrame, city_states: Dictionary) -> DataFrame:
    """Count the cleaned orders that violate each rule and report the lowest violating order id."""
    orders, expected_state = city_states.look_up(orders, F.col("city"))
    derived = derived_columns() | {"order_month": month_key("order_date")}
    rules = {
        f"wrong_{name}": ~value.eqNullSafe(F.col(name))
        for name, value in derived.items()
    }
    rules["ordered_before_signup"] = F.to_date("order_date") < F.to_date("signup_date")
    rules["state_contradicts_city"] = F.col("state") != expected_state

    def build_violation_exprs(rule: str) -> list[str]:
        return [
            f"count_if({rule}) AS order_count",
            f"min(order_id) FILTER (WHERE {rule}) AS first_order_id",
        ]

    return summarize_each(
        orders.withColumns(rules), rules, "rule", build_violation_exprs
    )
