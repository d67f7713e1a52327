"""Content-based detection of purchases that were submitted more than once.

Two rows match if they share a blocking key (customer, day and product) and agree on every match
field that is non-null in both. Pairwise comparison is avoided: a pair of null masks determines
which fields to compare, so matching rows with those masks share a join key and are linked to the
first row with that key.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidytill.functions.text import lower_case, row_digest
from tidytill.operators.components import connected_components
from tidytill.operators.filters import filter_without_pushdown
from tidytill.operators.joins import lookup_join
from tidytill.plans.cleaning.parsing import parse_fields
from tidytill.rules import Spellings
from tidytill.runtime.workspace import checkpoint, stage

MATCH_FIELDS = ("age", "city", "quantity", "unit_price", "payment_method")


def find_duplicate_purchases(raw: DataFrame, spellings: Spellings) -> DataFrame:
    """Return ``seq`` and ``order_id`` for each row that matches another, directly or transitively.

    Each connected component is one purchase: ``first_seq`` is its first row, ``row_count`` its
    number of rows and ``id_count`` its number of distinct order ids.
    """
    fields = ["order_id", "customer_id", "order_date", "product_name", *MATCH_FIELDS]
    parsed = parse_fields(raw.select("seq", *fields), fields, spellings)
    has_blocking_key = F.expr(
        "customer_id IS NOT NULL AND order_date IS NOT NULL AND product_name <> ''"
    )
    blocking_cols = [
        "customer_id",
        F.expr("string(date(order_date))"),
        lower_case(F.col("product_name")),
    ]
    df = stage(
        filter_without_pushdown(parsed, has_blocking_key).select(
            "seq",
            "order_id",
            row_digest(blocking_cols).alias("occasion"),
            F.array(*(F.col(name).cast("string") for name in MATCH_FIELDS)).alias(
                "details"
            ),
        ),
        "occasions",
    )

    null_mask = " + ".join(
        f"if(details[{n}] IS NULL, {1 << n}, 0)" for n in range(len(MATCH_FIELDS))
    )
    df = df.withColumn("gaps", F.expr(null_mask))
    candidate_blocks = (
        df.groupBy("occasion")
        .agg(
            F.count("*").alias("rows"),
            F.expr("bit_or(shiftleft(1L, gaps)) AS patterns"),
        )
        .filter("rows > 1")
    )
    df = checkpoint(lookup_join(df, candidate_blocks, ["occasion"], "seq", "inner"))

    components = connected_components(_build_match_edges(df)).toDF("seq", "root")
    df = df.join(components, "seq", "left").selectExpr(
        "seq", "order_id", "nvl(root, seq) AS first_seq"
    )
    purchases = (
        df.groupBy("first_seq")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("order_id").alias("id_count"),
        )
        .filter("row_count > 1")
    )
    duplicates = lookup_join(df, purchases, ["first_seq"], "seq", "inner")
    return duplicates.select("seq", "order_id", *purchases.columns)


def _build_match_edges(df: DataFrame) -> DataFrame:
    """Build edges between matching rows, giving each row a join key per null mask in its block."""
    block_masks = f"filter(sequence(0, {(1 << len(MATCH_FIELDS)) - 1}), p -> getbit(patterns, p) = 1)"
    keyed = df.withColumn("other", F.explode(F.expr(block_masks))).selectExpr(
        "seq",
        "gaps",
        "occasion",
        "least(gaps, other) AS low",
        "greatest(gaps, other) AS high",
        "transform(details, (detail, n) -> if(getbit(gaps | other, n) = 0, detail, '')) AS shared",
    )
    key_cols = ["occasion", "low", "high", "shared"]
    # Require both masks: rows sharing a mask and key are linked only via a row with the other mask.
    match_groups = (
        keyed.groupBy(*key_cols)
        .agg(
            F.min("seq").alias("hub"),
            F.expr("min(gaps) = low AND max(gaps) = high AS joined"),
        )
        .filter("joined")
    )
    return lookup_join(keyed, match_groups, key_cols, "seq", "inner").select(
        "seq", "hub"
    )
