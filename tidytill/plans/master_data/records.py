"""Customer and product golden records, built from the first occurrence of each order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.functions.aggregates import argmax_label
from tidytill.operators.typical import typical_values
from tidytill.plans.cleaning.filling import BY_CUSTOMER
from tidytill.plans.cleaning.orders import first_copies
from tidytill.plans.cleaning.parsing import parse_fields
from tidytill.rules import Spellings
from tidytill.runtime.workspace import stage

_CUSTOMER_ATTRIBUTES = [name for name in BY_CUSTOMER.modes if name != "returned"]


def build_customer_master(raw: DataFrame, spellings: Spellings) -> DataFrame:
    """Return each customer's modal name and attributes, median age and earliest signup date."""
    key = "customer_id"
    orders = _parse_orders(
        raw, spellings, key, [*_CUSTOMER_ATTRIBUTES, "age", "signup_date"]
    )
    totals = orders.groupBy(key).agg(
        F.count("*").alias("order_count"), F.min("signup_date").alias("signup_date")
    )
    profiles = typical_values(
        orders, [key], modes=_CUSTOMER_ATTRIBUTES, medians=["age"]
    )
    return totals.join(profiles, key).select(
        key, "order_count", *_CUSTOMER_ATTRIBUTES, "age", "signup_date"
    )


def build_product_master(raw: DataFrame, spellings: Spellings) -> DataFrame:
    """Return each product's modal category, category agreement counts and price statistics."""
    key = "product_name"
    orders = _parse_orders(raw, spellings, key, ["product_category", "unit_price"])
    totals = (
        orders.groupBy(key, "product_category")
        .agg(
            F.count("*").alias("rows"),
            F.count("product_category").alias("votes"),
            F.min("unit_price").alias("min_price"),
            F.max("unit_price").alias("max_price"),
        )
        .groupBy(key)
        .agg(
            F.sum("rows").alias("order_count"),
            argmax_label("product_category", "votes").alias("product_category"),
            F.max("votes").alias("agreeing_orders"),
            (F.sum("votes") - F.max("votes")).alias("disagreeing_orders"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
        )
    )
    return totals.join(
        typical_values(orders, [key], medians=["unit_price"]), key, "left"
    ).select(
        *totals.drop("max_price").columns,
        F.col("unit_price").alias("median_price"),
        "max_price"
    )


def _parse_orders(
    raw: DataFrame, spellings: Spellings, key: str, fields: Sequence[str]
) -> DataFrame:
    parsed = parse_fields(first_copies(raw), [key, *fields], spellings).select(
        key, *fields
    )
    return stage(parsed, "parsed").dropna(subset=key)
