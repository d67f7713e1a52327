"""Customer analysis job: read cleaned orders and write the results to an output directory.

Outputs:

- ``customers.parquet``: one row per customer, with lifetime value, RFM scores and segment
- ``segments_csv``, ``demographics_csv`` and ``cities_csv``: spending by customer group
- ``cohorts_csv`` and ``monthly_flow_csv``: customer retention
- ``top_customers_csv``: the top customers by revenue
- ``report.md``: a summary of the customer base and its segments
"""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidytill.operators.ranking import rank_labels
from tidytill.plans.customers import groups, movements, value
from tidytill.rules import GUEST_ACCOUNT
from tidytill.runtime.parallelism import run_concurrently
from tidytill.runtime.workspace import stage
from tidytill.sources.job_folder import JobFolder
from tidytill.sources.orders import read_clean_orders
from tidytill.sources.tables import write_table

TOP_CUSTOMERS = 20


def run_customer_analysis(
    spark: SparkSession,
    orders_path: str,
    output_dir: str,
    shared_accounts: Sequence[str] = (GUEST_ACCOUNT,),
) -> DataFrame:
    """Run customer analysis on cleaned orders from a table or CSV and return the segment summary.

    ``shared_accounts`` each represent many people and are reported apart from the RFM segments.
    """
    output = JobFolder(spark, "customers", output_dir, [orders_path])
    orders = read_clean_orders(spark, orders_path)
    with output.writing():
        segments, _ = run_concurrently(
            spark,
            lambda: _publish_purchases(orders, shared_accounts, output),
            lambda: _publish_groups(orders, output),
        )
        output.write_report(
            "report.md", "Customer analysis", _build_report(segments.collect())
        )
    return segments


def _publish_purchases(
    orders: DataFrame, shared_accounts: Sequence[str], output: JobFolder
) -> DataFrame:
    """Write all outputs derived from orders aggregated by customer, day and category."""
    purchases = stage(value.daily_purchases(orders), "daily")
    retention_tables = {
        "cohorts": (
            groups.cohort_retention(purchases),
            ["cohort_month", "months_since_signup"],
        ),
        "monthly_flow": (movements.monthly_flow(purchases), ["order_month", "status"]),
    }
    return run_concurrently(
        orders.sparkSession,
        lambda: _publish_customers(purchases, shared_accounts, output),
        lambda: output.publish_summaries(retention_tables),
    )[0]


def _publish_customers(
    purchases: DataFrame, shared_accounts: Sequence[str], output: JobFolder
) -> DataFrame:
    segmented = groups.segment_customers(purchases, shared_accounts)
    scores = segmented.drop("order_count", "returned_orders", "cents")
    customers = write_table(
        value.lifetime_value(purchases).join(scores, "customer_id"),
        output / "customers.parquet",
    )
    by_revenue = [F.desc("revenue"), "customer_id"]
    top_customers = rank_labels(
        customers.orderBy(*by_revenue).limit(TOP_CUSTOMERS), *by_revenue
    )
    tables = {
        "segments": (groups.segment_summary(segmented), ["position"]),
        "top_customers": (top_customers, ["position"]),
    }
    return output.publish_summaries(tables)["segments"]


def _publish_groups(orders: DataFrame, output: JobFolder) -> None:
    def publish(name: str, keys: list[str]) -> None:
        output.publish_summaries({name: (groups.spending_by(orders, keys), keys)})

    run_concurrently(
        orders.sparkSession,
        lambda: publish("demographics", groups.DEMOGRAPHICS),
        lambda: publish("cities", ["city"]),
    )


def _build_report(segments: list[Row]) -> dict[str, dict[str, Any]]:
    return {
        "Customer base": {
            "Customers": sum(row.customer_count for row in segments),
            "Orders": sum(row.order_count for row in segments),
            "Revenue": f"{sum(row.revenue for row in segments):,.2f}",
        },
        "Segments": {
            row.segment: (
                f"{row.customer_count} customers ({row.customer_share_pct:.1f}%), "
                f"revenue {row.revenue:,.2f}, {row.repeat_customer_pct:.1f}% ordered again, "
                f"last order {row.average_recency_days:.0f} days ago on average"
            )
            for row in segments
        },
    }
