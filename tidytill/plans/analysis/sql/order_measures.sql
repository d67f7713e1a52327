-- One row per order and measure.
SELECT order_id, measure, value
FROM (
    SELECT
        order_id, age::DOUBLE AS age, quantity::DOUBLE AS quantity, unit_price, discount_pct,
        rating, gross_amount, discount_amount, net_amount
    FROM order_history
)
UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (order_id))))
