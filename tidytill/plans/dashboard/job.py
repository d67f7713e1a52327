"""Dashboard job: read cleaned orders and write chart data to an output directory.

Writes one small CSV per chart, for use in any plotting or BI tool:

- ``panels_csv``: revenue by category and by month, payment counts and order values
- ``scatter_csv``: sampled orders for the age vs. order value scatter plot
- ``histogram_csv`` and ``density_csv``: the distribution of order values
- ``payment_shares_csv``: order share by payment method, for the pie chart
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidytill.plans.analysis.breakdowns import LabelTotals, order_shares
from tidytill.plans.dashboard import charts
from tidytill.runtime.parallelism import run_concurrently
from tidytill.sources.csv_files import read_typed_csv
from tidytill.sources.job_folder import JobFolder
from tidytill.sources.orders import read_clean_orders

_PANEL_COLUMNS = """
    panel string, position int, label string, bin_low double, bin_high double, value double
"""


def run_dashboard(
    spark: SparkSession, orders_path: str, output_dir: str, resume: bool = False
) -> DataFrame:
    """Read cleaned orders from a table or CSV, write the chart tables and return the panels.

    With ``resume``, reuse the existing output if the job already completed on the same input.
    """
    output = JobFolder(spark, "dashboard", output_dir, [orders_path])
    if resume and output.is_up_to_date():
        return read_typed_csv(
            spark, output / "panels_csv", StructType.fromDDL(_PANEL_COLUMNS)
        )
    orders = read_clean_orders(spark, orders_path)
    totals, order_values = run_concurrently(
        spark,
        lambda: LabelTotals(orders, charts.PANEL_LABELS),
        lambda: charts.OrderValues.counted(orders),
    )
    tables = {
        "panels": (charts.panels(totals, order_values), ["panel", "position"]),
        "scatter": (charts.scatter_points(orders), ["order_id"]),
        "histogram": (order_values.histogram(), ["bin"]),
        "density": (order_values.density(), ["point"]),
        "payment_shares": (order_shares(totals, "payment_method"), ["position"]),
    }
    with output.writing():
        return output.publish_summaries(tables)["panels"]
