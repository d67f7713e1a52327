"""Revenue bridge: decompose revenue changes into volume, price, discount and product effects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidytill.functions.dates import month_index_to_key, month_key_to_index
from tidytill.functions.money import from_cents, sum_cents

# Effects below this magnitude are floating-point summation error and are treated as zero.
_ZERO_TOLERANCE = 0.001


def year_on_year(orders: DataFrame) -> DataFrame:
    """Decompose each month's year-over-year change from ``prior_revenue`` to ``revenue``.

    Products sold in both periods contribute three effects: volume (change in units at the prior
    price), price (change in price on current units) and discount (reduction in total discount).
    Products sold in only one period contribute to ``gained_revenue`` or ``lost_revenue``.
    Orders with a null product name are treated as a single product.
    """
    sales_totals = F.struct(
        F.sum("quantity").alias("units"),
        sum_cents("gross_amount").alias("gross"),
        sum_cents("net_amount").alias("net"),
    )

    def sum_as_amount(cents_expr: str) -> Column:
        return from_cents(F.zeroifnull(F.sum(F.expr(cents_expr))))

    def sum_effect(cents_expr: str) -> Column:
        return F.when(
            F.abs(sum_as_amount(cents_expr)) >= _ZERO_TOLERANCE,
            sum_as_amount(cents_expr),
        ).otherwise(0.0)

    prior_price = "try_divide(before.gross, before.units)"
    return (
        orders.groupBy(month_key_to_index("order_month").alias("month"), "product_name")
        .agg(sales_totals.alias("sold"))
        .selectExpr(
            "product_name",
            "stack(2, month, sold, NULL, month + 12, NULL, sold) AS (month, now, before)",
        )
        .groupBy("month", "product_name")
        .agg(F.max("now").alias("now"), F.max("before").alias("before"))
        .groupBy(month_index_to_key(F.col("month")).alias("order_month"))
        .agg(
            sum_as_amount("before.net").alias("prior_revenue"),
            sum_effect(f"(now.units - before.units) * {prior_price}").alias(
                "volume_effect"
            ),
            sum_effect(f"now.gross - now.units * {prior_price}").alias("price_effect"),
            sum_effect("before.gross - before.net - now.gross + now.net").alias(
                "discount_effect"
            ),
            sum_as_amount("if(before IS NULL, now.net, 0)").alias("gained_revenue"),
            sum_as_amount("if(now IS NULL, before.net, 0)").alias("lost_revenue"),
            sum_as_amount("now.net").alias("revenue"),
            F.expr("count(now) > 0 AND count(before) > 0 AS comparable"),
        )
        .filter("comparable")
        .drop("comparable")
    )
