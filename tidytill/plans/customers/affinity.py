"""Product affinity analysis based on customer co-purchases."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.functions.numbers import percent
from tidytill.operators.dedup import top_per_key
from tidytill.operators.joins import SideTable, lookup_join
from tidytill.operators.ranking import rank_rows
from tidytill.rules import GUEST_ACCOUNT
from tidytill.runtime.parallelism import shuffle_partitions
from tidytill.runtime.workspace import stage


def top_partners_by_lift(
    orders: DataFrame,
    count: int = 5,
    min_shared_buyers: int = 5,
    shared_accounts: Sequence[str] = (GUEST_ACCOUNT,),
    block_size: int = 256,
) -> DataFrame:
    """Return each product's top ``count`` partners by ``lift``, breaking ties by ascending name.

    Lift is the ratio of two products' shared buyers to the number expected under independence.
    Orders from ``shared_accounts`` and orders without a product name are excluded.
    """
    purchases = stage(
        orders.filter(~F.col("customer_id").isin(list(shared_accounts)))
        .select("customer_id", "product_name")
        .dropna()
        .distinct(),
        "bought",
    )
    customer_count = purchases.select("customer_id").distinct().count()
    buyer_counts = (
        purchases.groupBy("product_name")
        .count()
        .filter(F.col("count") >= min_shared_buyers)
    )
    # Count pairs by integer id. Ids are assigned in name order, so they break ties the same way.
    products = SideTable.of(rank_rows(buyer_counts, "product_name"), ["product_name"])

    def join_product_details(pairs: DataFrame, role: str, spread_by: str) -> DataFrame:
        details = products.rows.toDF(role, f"{role}_name", f"{role}_buyers")
        return SideTable(details, [role], products.size).join_onto(
            pairs, spread_by, "inner"
        )

    indexed = products.join_onto(purchases, "customer_id", "inner").select(
        "customer_id", "position"
    )
    pair_counts = _count_shared_buyers(indexed, block_size).filter(
        F.col("shared_buyers") >= min_shared_buyers
    )
    pairs = join_product_details(
        stage(pair_counts, "pairs"), "partner", spread_by="product"
    )
    by_lift = [*map(F.desc, _exact_ratio("shared_buyers", "partner_buyers")), "partner"]
    top_pairs = top_per_key(pairs, ["product"], by_lift, count, "position")
    return join_product_details(top_pairs, "product", spread_by="partner").select(
        "product_name",
        "position",
        "partner_name",
        "product_buyers",
        "partner_buyers",
        "shared_buyers",
        percent("shared_buyers", "product_buyers").alias("confidence_pct"),
        F.expr(
            f"{customer_count}D * shared_buyers / (double(product_buyers) * partner_buyers) AS lift"
        ),
    )


def _count_shared_buyers(purchases: DataFrame, block_size: int) -> DataFrame:
    """Count the customers who bought both ``product`` and ``partner``, for each pair.

    To mitigate skew, each customer's products are split into blocks of about ``block_size`` and
    the block pairs are repartitioned. This spreads a customer with many products across many
    tasks, each of which partially aggregates its pair counts before the shuffle.
    """
    skewed_customers = (
        purchases.groupBy("customer_id").count().filter(F.col("count") > block_size)
    )
    block_id = F.zeroifnull(
        F.pmod(F.xxhash64("position"), F.ceil(F.col("count") / block_size))
    )
    blocks = (
        lookup_join(purchases, skewed_customers, ["customer_id"], spread_by="position")
        .groupBy("customer_id", block_id)
        .agg(F.collect_list("position"))
    )
    return (
        blocks.toDF("customer_id", "block", "products")
        .join(blocks.toDF("customer_id", "other", "partners"), "customer_id")
        .repartition(
            shuffle_partitions(purchases.sparkSession), "customer_id", "block", "other"
        )
        .select(F.explode("products").alias("product"), "partners")
        .select("product", F.explode("partners").alias("partner"))
        .filter("product < partner")
        .groupBy("product", "partner")
        .agg(F.count("*").alias("shared_buyers"))
        .selectExpr(
            "stack(2, product, partner, partner, product) AS (product, partner)",
            "shared_buyers",
        )
    )


def _exact_ratio(numerator: str, denominator: str) -> list[Column]:
    """Return the first and next 18 decimal places of a ratio of at most 1, as sort keys.

    Together they are precise enough to distinguish any two such ratios of counts.
    """
    scaled = f"CAST({numerator} AS decimal(19)) * {10**18}BD"
    remainder = f"CAST({scaled} % {denominator} AS decimal(19)) * {10**18}BD"
    return [
        F.expr(f"{scaled} DIV {denominator}"),
        F.expr(f"{remainder} DIV {denominator}"),
    ]
