"""Shared metrics for reports on cleaned orders, each defined once as an aliased aggregate."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidytill.functions.money import mean_amount, sum_amount, sum_cents
from tidytill.functions.numbers import percent


def order_count() -> Column:
    return F.count("*").alias("order_count")


def customer_count() -> Column:
    """Count distinct customers exactly. Spark partitions the work by group and customer ID."""
    return F.count_distinct("customer_id").alias("customer_count")


def revenue() -> Column:
    """Sum net amounts with cent precision, including returned orders."""
    return sum_amount("net_amount").alias("revenue")


def revenue_cents() -> Column:
    """Return ``revenue`` in integer cents, for totals that will be re-aggregated."""
    return sum_cents("net_amount").alias("cents")


def average_order_value() -> Column:
    return mean_amount("net_amount").alias("average_order_value")


def returned_orders() -> Column:
    return F.expr("count_if(returned = 1)").alias("returned_orders")


def return_rate_pct() -> Column:
    return percent(returned_orders(), order_count()).alias("return_rate_pct")
