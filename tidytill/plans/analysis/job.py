"""Exploratory analysis job that reads cleaned orders and writes results to an output folder.

Outputs:

- ``statistics_csv`` and ``correlations_csv``: statistics and correlations for the eight measures
- ``outliers_csv``: orders above the upper fence, sorted by amount descending
- one CSV folder for each entry in ``BREAKDOWNS``
- ``summary.json`` and ``report.md``: key metrics as a JSON record and a Markdown report
"""

from collections.abc import Callable, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from tidytill import schema
from tidytill.functions.literals import create_literal_df
from tidytill.functions.numbers import amount_text, round_half_even
from tidytill.operators.outliers import fence_from_quartiles
from tidytill.operators.statistics import (
    Matrix,
    correlations,
    descriptive_statistics,
    labelled_matrix,
)
from tidytill.plans.analysis import breakdowns, outliers
from tidytill.runtime.parallelism import run_concurrently
from tidytill.runtime.workspace import stage
from tidytill.sources.csv_files import (
    publish_summary,
    write_sorted_csv,
    write_summary_csv,
)
from tidytill.sources.job_folder import JobFolder
from tidytill.sources.orders import read_clean_orders

BREAKDOWNS: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "monthly_revenue": breakdowns.revenue_by_month,
    "category_revenue": partial(breakdowns.revenue_by, label="product_category"),
    "city_revenue": partial(breakdowns.revenue_by, label="city"),
    "payment_mix": partial(breakdowns.order_shares, label="payment_method"),
    "tier_order_value": partial(breakdowns.average_order_values, label="customer_tier"),
    "category_rating": partial(breakdowns.average_ratings, label="product_category"),
    "channel_return_rate": partial(breakdowns.return_rates, label="channel"),
}

_LABELS = (
    "order_month",
    "product_category",
    "city",
    "payment_method",
    "customer_tier",
    "channel",
)
_SUMMARY_FILE = "summary.json"
_TOP_LISTS = ("top_categories", "top_cities")
_TOP_LIST_LENGTH = 5
_SUMMARY_COLUMNS = """
    row_count bigint,
    customer_count bigint,
    total_revenue double,
    average_order_value double,
    median_order_value double,
    top_category_by_revenue string,
    top_city_by_revenue string,
    most_used_payment_method string,
    best_sales_month string,
    highest_average_order_value_tier string,
    highest_rated_category string,
    highest_return_rate_channel string,
    discount_to_revenue_correlation double,
    outlier_orders bigint,
    top_categories array<struct<label: string, revenue: double>>,
    top_cities array<struct<label: string, revenue: double>>
"""


def run_analysis(
    spark: SparkSession, orders_path: str, output_dir: str, resume: bool = False
) -> DataFrame:
    """Analyse cleaned orders from a table or CSV, write all outputs and return the summary row.

    With ``resume``, reuse the existing outputs if the job already completed for the same input.
    """
    job_folder = JobFolder(spark, "analysis", output_dir, [orders_path])
    if not (resume and job_folder.is_up_to_date()):
        orders = read_clean_orders(spark, orders_path)
        with job_folder.writing():
            _run_analysis(orders, job_folder)

    summary = job_folder.read_json(_SUMMARY_FILE)
    for name in _TOP_LISTS:
        summary[name] = [
            {"label": key, "revenue": value} for key, value in summary[name].items()
        ]
    return create_literal_df(spark, [summary], _SUMMARY_COLUMNS)


def _run_analysis(orders: DataFrame, job_folder: JobFolder) -> None:
    kpis, customer_count, top_rows = run_concurrently(
        orders.sparkSession,
        lambda: _publish_measures(orders, job_folder),
        orders.select("customer_id").dropna().distinct().count,
        lambda: _publish_breakdowns(
            breakdowns.LabelTotals(orders, _LABELS), job_folder
        ),
    )
    summary = _build_summary(kpis, customer_count, top_rows)
    job_folder.write_json(_SUMMARY_FILE, summary)
    job_folder.write_report("report.md", "Order analysis", _build_report(summary, kpis))


def _publish_measures(orders: DataFrame, job_folder: JobFolder) -> Row:
    """Write the descriptive statistics, correlations and outliers, and return the KPIs."""
    spark = orders.sparkSession
    statistics = descriptive_statistics(orders, schema.MEASURES)

    def publish_matrix(name: str, label_column: str, matrix: Matrix) -> DataFrame:
        matrix_df = labelled_matrix(spark, label_column, matrix, schema.MEASURES)
        write_summary_csv(matrix_df, job_folder / f"{name}_csv")
        return matrix_df

    def publish_correlations() -> float | None:
        matrix = correlations(orders, schema.MEASURES, statistics["mean"])
        correlations_df = publish_matrix("correlations", "measure", matrix)
        return correlations_df.filter("measure = 'discount_pct'").first().net_amount

    kpis, discount_correlation, _ = run_concurrently(
        spark,
        lambda: _publish_outliers(orders, statistics, job_folder),
        publish_correlations,
        lambda: publish_matrix("statistics", "statistic", statistics),
    )
    return Row(**kpis.asDict(), discount_correlation=discount_correlation)


def _publish_outliers(
    orders: DataFrame, statistics: Matrix, job_folder: JobFolder
) -> Row:
    """Write the outliers and return the overall KPIs, using the same fence for both."""
    fence = fence_from_quartiles(
        *(statistics[quartile].get("net_amount") for quartile in ("25%", "50%", "75%"))
    )
    median = round_half_even(fence["median"])
    kpis_df = outliers.compute_kpis(
        orders, fence, median.alias("median"), amount_text(median).alias("median_text")
    )

    def write_outliers() -> None:
        # Sorting scans its input twice, so filter and stage the small set of outliers first.
        outliers_df = stage(outliers.filter_above_fence(orders, fence), "outliers")
        write_sorted_csv(
            outliers_df, job_folder / "outliers_csv", *outliers.outlier_sort_order()
        )

    return run_concurrently(orders.sparkSession, kpis_df.first, write_outliers)[0]


def _publish_breakdowns(
    totals: breakdowns.LabelTotals, job_folder: JobFolder
) -> dict[str, list[Row]]:
    """Write each breakdown to CSV and return its top rows, keyed by breakdown name."""

    def publish_breakdown(name: str) -> list[Row]:
        df = publish_summary(
            BREAKDOWNS[name](totals), job_folder / f"{name}_csv", "position"
        )
        # Months are written in chronological order but must be ranked by revenue.
        sort_keys = (
            [df.revenue.desc(), "position"] if "revenue" in df.columns else ["position"]
        )
        return df.orderBy(*sort_keys).take(_TOP_LIST_LENGTH)

    top_rows = run_concurrently(
        totals.rows.sparkSession,
        *(partial(publish_breakdown, name) for name in BREAKDOWNS),
    )
    return dict(zip(BREAKDOWNS, top_rows, strict=True))


def _build_summary(
    kpis: Row, customers: int, top_rows: Mapping[str, list[Row]]
) -> dict[str, Any]:
    top_labels = {name: rows[0][0] if rows else None for name, rows in top_rows.items()}
    return {
        "row_count": kpis.order_count,
        "customer_count": customers,
        "total_revenue": kpis.total_revenue,
        "average_order_value": kpis.average_order_value,
        "median_order_value": kpis.median,
        "top_category_by_revenue": top_labels["category_revenue"],
        "top_city_by_revenue": top_labels["city_revenue"],
        "most_used_payment_method": top_labels["payment_mix"],
        "best_sales_month": top_labels["monthly_revenue"],
        "highest_average_order_value_tier": top_labels["tier_order_value"],
        "highest_rated_category": top_labels["category_rating"],
        "highest_return_rate_channel": top_labels["channel_return_rate"],
        "discount_to_revenue_correlation": kpis.discount_correlation,
        "outlier_orders": kpis.outlier_orders,
        "top_categories": {row[0]: row.revenue for row in top_rows["category_revenue"]},
        "top_cities": {row[0]: row.revenue for row in top_rows["city_revenue"]},
    }


def _build_report(summary: Mapping[str, Any], kpis: Row) -> dict[str, dict[str, Any]]:
    return {
        "Totals": {
            "Orders": summary["row_count"],
            "Customers": summary["customer_count"],
            "Revenue": kpis.total_revenue_text,
            "Mean order value": kpis.average_order_value_text,
            "Median order value": kpis.median_text,
            "Correlation of discount and order value": kpis.discount_correlation,
        },
        "Leaders": {
            "Category by revenue": summary["top_category_by_revenue"],
            "City by revenue": summary["top_city_by_revenue"],
            "Month by revenue": summary["best_sales_month"],
            "Payment method by orders": summary["most_used_payment_method"],
            "Tier by mean order value": summary["highest_average_order_value_tier"],
            "Category by rating": summary["highest_rated_category"],
            "Channel by return rate": summary["highest_return_rate_channel"],
        },
        "Large orders": {
            "Upper fence": kpis.upper_fence,
            "Orders above it": kpis.outlier_orders,
            "Their share of all orders": kpis.outlier_pct_text,
        },
    }
