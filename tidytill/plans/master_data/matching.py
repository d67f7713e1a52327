"""Entity resolution for customer accounts and product name variants."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.functions.aggregates import argmax_label
from tidytill.functions.text import lookup_key, lower_case, null_if_missing
from tidytill.operators.components import (
    add_component_aggregates,
    build_edges_by_shared_key,
)
from tidytill.operators.spelling import build_single_edit_edges
from tidytill.plans.cleaning.parsing import parse_fields
from tidytill.runtime.parallelism import run_concurrently
from tidytill.runtime.workspace import checkpoint, stage


def group_linked_accounts(raw: DataFrame) -> DataFrame:
    """Assign each account the ``group_id`` and ``group_size`` of its connected component.

    Accounts are linked if they share an order id, or both a name (case-insensitive) and signup day.
    """
    parsed = parse_fields(
        raw, ["order_id", "customer_id", "customer_name", "signup_date"]
    )
    match_keys = stage(
        parsed.select(
            "seq",
            "customer_id",
            "order_id",
            F.nullif(lower_case(F.col("customer_name")), F.lit("")).alias("name"),
            F.to_date("signup_date").alias("signup_day"),
        ),
        "clues",
    )
    order_edges, identity_edges = run_concurrently(
        raw.sparkSession,
        lambda: build_edges_by_shared_key(
            match_keys, "customer_id", ["order_id"], row_id="seq"
        ),
        lambda: build_edges_by_shared_key(
            match_keys, "customer_id", ["name", "signup_day"], row_id="seq"
        ),
    )
    return add_component_aggregates(
        match_keys.select("customer_id").dropna().distinct(),
        "customer_id",
        order_edges.union(identity_edges),
        F.min("customer_id").alias("group_id"),
        F.count("*").alias("group_size"),
    )


def spelling_groups(raw: DataFrame) -> DataFrame:
    """Map each lowercase product name to the most frequent one reachable through single edits."""
    spellings = checkpoint(
        raw.groupBy("product_name")
        .count()
        .groupBy(lookup_key(null_if_missing(F.col("product_name"))).alias("spelling"))
        .agg(F.sum("count").alias("row_count"))
        # Edges use surrogate ids to avoid carrying long strings. The checkpoint keeps ids stable.
        .withColumn("id", F.monotonically_increasing_id())
    ).filter("spelling != ''")
    return add_component_aggregates(
        spellings,
        "id",
        build_single_edit_edges(spellings, "id", "spelling"),
        argmax_label("spelling", "row_count").alias("standard_spelling"),
        F.count("*").alias("group_size"),
    ).drop("id")
