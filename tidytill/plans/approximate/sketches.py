"""Approximate quantiles, distinct counts and frequent values of orders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidytill.operators.joins import SideTable, lookup_join
from tidytill.operators.outliers import upper_fence
from tidytill.operators.sketching import Sketch, sketch_groups
from tidytill.plans.analysis import metrics
from tidytill.plans.cleaning.parsing import parse_fields
from tidytill.runtime.parallelism import run_concurrently
from tidytill.runtime.workspace import stage

# A quantile sketch of size k has a normalized rank error below 3 / k with 99% confidence.
_QUARTILE_SKETCH_SIZE = 16384
_FENCE_SKETCH_SIZE = 4096
_PRICE_SKETCH_SIZE = 1024

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_BITS = 14

# Tracking this many values bounds the error of each estimated count to 0.025% of the row count.
_TRACKED_VALUES = 10_000
MIN_FREQUENT_SHARE = 0.0015


def quartile_estimates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return an ``estimate`` per ``measure`` and ``quartile``, with the exact ``value_count``."""
    sketches = {name: Sketch.quantiles(name, _QUARTILE_SKETCH_SIZE) for name in columns}
    return (
        sketch_groups(df, [], sketches)
        .unpivot([], list(columns), "measure", "sketch")
        .select(
            "measure",
            _size("sketch").alias("value_count"),
            _sketch_quantiles("sketch", 0.25, 0.5, 0.75).alias("found"),
        )
        .selectExpr("*", "posexplode(found) AS (place, estimate)")
        .selectExpr("measure", "place + 1 AS quartile", "value_count", "estimate")
    )


def screen_for_outliers(orders: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate each group's upper IQR fence and return the exact number of orders above it."""
    quartiles = _sketch_quantiles("values", 0.25, 0.75)
    fences = (
        sketch_groups(
            orders, keys, {"values": Sketch.quantiles("net_amount", _FENCE_SKETCH_SIZE)}
        )
        .select(*keys, quartiles[0].alias("q1"), quartiles[1].alias("q3"))
        .withColumn("upper_fence", upper_fence(F.col("q1"), F.col("q3")))
    )
    return (
        lookup_join(orders, fences, keys, spread_by="order_id")
        .groupBy(*keys)
        .agg(
            metrics.order_count(),
            *(F.first(name).alias(name) for name in ("q1", "q3", "upper_fence")),
            F.expr("count_if(net_amount > upper_fence) AS outlier_orders"),
        )
    )


def estimated_prices(raw: DataFrame) -> DataFrame:
    """Estimate a price for each row without a valid one.

    Uses the product's approximate median price, falling back to the approximate overall median.
    """
    fields = ["product_name", "unit_price"]
    parsed = stage(parse_fields(raw.select("seq", *fields), fields), "prices")

    def estimate_medians(*keys: str) -> DataFrame:
        sketches = {"prices": Sketch.quantiles("unit_price", _PRICE_SKETCH_SIZE)}
        return sketch_groups(parsed.dropna(subset="unit_price"), keys, sketches).select(
            *keys,
            _size("prices").alias("size"),
            _sketch_quantiles("prices", 0.5)[0].alias("median"),
        )

    product_medians, overall_stats = run_concurrently(
        raw.sparkSession,
        lambda: SideTable.of(estimate_medians("product_name"), ["product_name"]),
        estimate_medians().first,
    )
    return product_medians.join_onto(
        parsed.filter("unit_price IS NULL"), spread_by="seq"
    ).select(
        "seq",
        F.when(F.isnull("size"), "overall").otherwise("product").alias("source"),
        F.coalesce("size", F.lit(overall_stats["size"])).alias("pool_size"),
        F.coalesce("median", F.lit(overall_stats["median"])).alias("unit_price"),
    )


def customer_reach(orders: DataFrame, label: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customers per label."""
    # Hash the ids first because the sketch ignores empty strings.
    hll_sketch = Sketch.distinct_values(F.xxhash64("customer_id"), _HLL_BITS)
    window = Window.partitionBy(label).orderBy("order_month")
    return sketch_groups(
        orders,
        [label, "order_month"],
        {"order_count": Sketch.count("*"), "seen": hll_sketch},
    ).select(
        label,
        "order_month",
        "order_count",
        F.hll_sketch_estimate("seen").alias("month_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("seen").over(window)).alias(
            "customers_to_date"
        ),
    )


def frequent_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the frequent values of each string column.

    A value is frequent if its estimated share of non-null values reaches ``MIN_FREQUENT_SHARE``.
    """
    max_candidates = round(2 / MIN_FREQUENT_SHARE)
    values = df.unpivot([], list(columns), "field_name", "value").dropna()
    sketches = {
        "value_count": Sketch.count("value"),
        "seen": Sketch.frequent_values("value", _TRACKED_VALUES),
    }
    top_k_expr = f"approx_top_k_estimate(seen, {max_candidates})"
    return (
        sketch_groups(values, ["field_name"], sketches)
        .selectExpr("*", f"inline({top_k_expr}) AS (value, estimated_count)")
        .filter(F.col("estimated_count") >= MIN_FREQUENT_SHARE * F.col("value_count"))
        .select("field_name", "value", "value_count", "estimated_count")
    )


def _size(sketch: str) -> Column:
    return F.kll_sketch_get_n_double(sketch)


def _sketch_quantiles(sketch: str, *ranks: float) -> Column:
    """Return the quantiles at the given normalized ranks, or null if the sketch is empty."""
    return F.when(
        _size(sketch) > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(list(ranks)))
    )
