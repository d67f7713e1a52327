"""Monthly sales trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidytill.functions.aggregates import argmax_label
from tidytill.functions.dates import month_index_to_key, month_key_to_index
from tidytill.functions.money import from_cents
from tidytill.functions.numbers import percent
from tidytill.operators.joins import lookup_join
from tidytill.operators.outliers import iqr_fences
from tidytill.plans.analysis import metrics
from tidytill.runtime.workspace import checkpoint_with_aggregates


class MonthlyRevenue:
    """Checkpointed revenue in ``cents`` per category and ``month`` index.

    ``first`` and ``last`` are the minimum and maximum month indices across all orders. If there
    are no orders, they define an empty range.
    """

    def __init__(self, orders: DataFrame):
        totals = orders.groupBy("product_category", "order_month").agg(
            metrics.revenue_cents()
        )
        totals, month_range = checkpoint_with_aggregates(
            totals.select(
                "product_category",
                month_key_to_index("order_month").alias("month"),
                "cents",
            ),
            first=F.coalesce(F.min("month"), F.lit(0)),
            last=F.coalesce(F.max("month"), F.lit(-1)),
        )
        self._totals = totals.dropna(subset="product_category")
        self.first: int = month_range["first"]
        self.last: int = month_range["last"]

    def series(self, until: int) -> DataFrame:
        """Return a zero-filled monthly series per category, from ``first`` through ``until``.

        Only categories with orders in that range are included.
        """
        totals = self._totals.filter(F.col("month") <= until)
        month_spine = (
            totals.select("product_category")
            .distinct()
            .selectExpr(
                "*", f"explode(sequence({self.first}, {until})) AS month", "0L AS cents"
            )
        )
        return (
            totals.unionByName(month_spine)
            .groupBy("product_category", "month")
            .agg(F.sum("cents").alias("cents"))
        )


def category_trend(orders: DataFrame) -> DataFrame:
    """Return zero-filled monthly revenue, growth, moving average and seasonality per category."""
    monthly_revenue = MonthlyRevenue(orders)
    cents = F.col("cents")
    category_window = Window.partitionBy("product_category")
    seasonal_mean = F.avg(cents).over(
        Window.partitionBy("product_category", F.col("month") % 12)
    )

    def lag_cents(months: int) -> Column:
        return F.lag(cents, months).over(category_window.orderBy("month"))

    return monthly_revenue.series(until=monthly_revenue.last).select(
        "product_category",
        month_index_to_key(F.col("month")).alias("order_month"),
        from_cents(cents).alias("revenue"),
        percent(cents - lag_cents(1), lag_cents(1)).alias("month_change_pct"),
        percent(cents - lag_cents(12), lag_cents(12)).alias("year_change_pct"),
        from_cents((cents + lag_cents(1) + lag_cents(2)) / 3).alias("moving_average"),
        F.try_divide(seasonal_mean, F.avg(cents).over(category_window)).alias(
            "seasonal_index"
        ),
    )


def summary_per_month(orders: DataFrame) -> DataFrame:
    """Return order, customer and outlier counts, median order value and top labels per month.

    Outliers are detected using a separate IQR fence for each month.
    """
    keys = ["order_month"]
    labels = ["product_category", "city", "payment_method"]
    monthly_metrics = (
        lookup_join(
            orders, iqr_fences(orders, "net_amount", keys), keys, spread_by="order_id"
        )
        .groupBy(*keys)
        .agg(
            metrics.order_count(),
            metrics.customer_count(),
            F.first("median").alias("median_order_value"),
            F.expr("count_if(net_amount > upper_fence) AS outlier_orders"),
        )
    )
    top_labels = (
        orders.groupingSets([[*keys, label] for label in labels], *keys, *labels)
        .agg(metrics.order_count(), metrics.revenue_cents())
        .groupBy(*keys)
        .agg(
            argmax_label("product_category", "cents").alias("top_category"),
            argmax_label("city", "cents").alias("top_city"),
            argmax_label("payment_method", "order_count").alias("top_payment_method"),
        )
    )
    return monthly_metrics.join(top_labels, keys)
