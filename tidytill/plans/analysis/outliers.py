"""IQR outlier detection and KPIs for order value."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.functions.money import sum_amount
from tidytill.functions.numbers import (
    amount_text,
    percent,
    percent_text,
    round_half_even,
)
from tidytill.operators.joins import SideTable
from tidytill.operators.outliers import iqr_fences, overall_fence
from tidytill.plans.analysis import metrics
from tidytill.runtime.parallelism import run_concurrently

Fence = Mapping[str, Column]


def order_value_fence(orders: DataFrame) -> Fence:
    """Compute the quartiles and upper IQR fence of ``net_amount`` across all orders."""
    return overall_fence(orders, "net_amount")


def filter_above_fence(orders: DataFrame, fence: Fence) -> DataFrame:
    """Return orders whose net amount is strictly above the upper fence."""
    return orders.filter(F.col("net_amount") > fence["upper_fence"])


def outlier_sort_order() -> list[Column]:
    """Return the sort order used in outlier reports."""
    return [F.desc("net_amount"), F.asc("order_id")]


def compute_kpis(
    orders: DataFrame, fence: Fence, *extra_aggregates: Column
) -> DataFrame:
    """Return one row with totals, the IQR fence, the outlier rate and formatted display values.

    ``extra_aggregates`` are computed in the same pass.
    """
    outlier_count = F.count_if(F.col("net_amount") > fence["upper_fence"])
    return orders.agg(
        metrics.order_count(),
        metrics.revenue().alias("total_revenue"),
        round_half_even(metrics.average_order_value()).alias("average_order_value"),
        *(fence[name] for name in ("q1", "q3", "iqr", "upper_fence")),
        outlier_count.alias("outlier_orders"),
        round_half_even(percent(outlier_count, metrics.order_count())).alias(
            "outlier_pct"
        ),
        *extra_aggregates,
    ).withColumns(
        {
            "total_revenue_text": amount_text(F.col("total_revenue")),
            "average_order_value_text": amount_text(F.col("average_order_value")),
            "outlier_pct_text": percent_text(F.col("outlier_pct")),
        }
    )


def fences_per_category(orders: DataFrame) -> DataFrame:
    """Compute IQR fences and outlier totals per category, and how many the global fence misses."""
    keys = ["product_category"]
    global_fence, category_fences = run_concurrently(
        orders.sparkSession,
        lambda: order_value_fence(orders),
        lambda: SideTable.of(iqr_fences(orders, "net_amount", keys), keys),
    )
    fence_columns = ["q1", "median", "q3", "upper_fence"]
    is_outlier = F.col("net_amount") > F.col("upper_fence")
    is_category_only_outlier = is_outlier & (
        F.col("net_amount") <= global_fence["upper_fence"]
    )
    return (
        category_fences.join_onto(orders, spread_by="order_id", how="inner")
        .groupBy(*keys)
        .agg(
            metrics.order_count(),
            *(F.first(name).alias(name) for name in fence_columns),
            F.count_if(is_outlier).alias("outlier_orders"),
            sum_amount("net_amount", where=is_outlier).alias("outlier_revenue"),
            F.count_if(is_category_only_outlier).alias("hidden_outliers"),
        )
    )
