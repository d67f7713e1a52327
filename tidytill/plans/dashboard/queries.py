"""Dashboard queries over the order history in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tidytill.plans.dashboard import charts, job
from tidytill.runtime.workspace import scratch_path
from tidytill.sources.tables import order_history, table_path


def dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full dashboard job in a scratch directory and return its four summary panels."""
    orders_path = table_path(data_dir, "order_history")
    return job.run_dashboard(spark, orders_path, scratch_path(spark, "dashboard"))


def histogram_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of order values with 25 equal-width bins."""
    return charts.OrderValues.of(order_history(spark, data_dir)).histogram()


def histogram_round_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of order values with about 25 bins and round-number edges."""
    return charts.OrderValues.of(order_history(spark, data_dir)).round_histogram()


def density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of order values, scaled to overlay the histogram."""
    return charts.OrderValues.of(order_history(spark, data_dir)).density()


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 350 orders for the age vs. order value scatter plot."""
    return charts.scatter_points(order_history(spark, data_dir))


def age_value_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all orders by tier, age and order value bin."""
    return charts.scatter_grid(order_history(spark, data_dir))
