"""Order-level models: return risk and rating imputation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.functions.dates import month_index_to_key, month_key_to_index
from tidytill.operators.additive_model import predict_mean, predict_probability
from tidytill.plans.cleaning.orders import first_copies
from tidytill.plans.cleaning.parsing import parse_fields
from tidytill.rules import VALID_RANGES, Spellings
from tidytill.runtime.workspace import stage

SCORED_MONTHS = 6
_LABEL_FEATURES = ("product_category", "channel", "payment_method", "customer_tier")


def _checkout_features() -> list[Column]:
    """Return the features available at checkout: categorical fields, binned discount and price."""
    discount_bin = F.rint(F.col("discount_pct") / 10)
    price_bin = F.rint(F.log2("unit_price"))
    return [*map(F.col, _LABEL_FEATURES), discount_bin, price_bin]


def return_risk(orders: DataFrame) -> DataFrame:
    """Predict ``return_probability`` for the last six months of orders, training on the rest."""
    last_month = month_key_to_index(F.max("order_month"))
    (cutoff_month,) = orders.agg(
        month_index_to_key(last_month - SCORED_MONTHS + 1)
    ).first()
    in_scoring_window = F.col("order_month") >= cutoff_month
    return predict_probability(
        orders.filter(~in_scoring_window),
        orders.filter(in_scoring_window),
        _checkout_features(),
        outcome="returned",
        name="return_probability",
    ).select("order_id", "returned", "return_probability")


def predicted_ratings(raw: DataFrame, spellings: Spellings) -> DataFrame:
    """Return a ``predicted_rating`` for the first occurrence of each order.

    ``role`` is ``fill`` for orders with no valid rating, ``test`` for rated orders received on
    every fifth day of the month (the holdout set), and ``train`` for the rest.
    """
    fields = [*_LABEL_FEATURES, "discount_pct", "unit_price", "returned", "rating"]
    role = F.expr("""CASE WHEN rating IS NULL THEN 'fill'
                WHEN day(received_at) % 5 = 0 THEN 'test'
                ELSE 'train' END AS role""")
    orders = stage(
        parse_fields(first_copies(raw), fields, spellings).select("seq", role, *fields),
        "parsed",
    )
    low, high = VALID_RANGES["rating"]
    return predict_mean(
        orders.filter("role = 'train'"),
        orders,
        [*_checkout_features(), F.col("returned")],
        outcome="rating",
        name="estimate",
    ).selectExpr(
        "seq",
        "rating AS known_rating",
        "role",
        f"if(estimate < {low}, {low}, if(estimate > {high}, {high}, estimate)) AS predicted_rating",
    )
