-- uses: first_orders
SELECT
    *,
    0.6745 * (unit_price - median_price) / greatest(
        median(abs(unit_price - median_price)) OVER (PARTITION BY product_name), median_price / 10
    ) AS score
FROM (
    SELECT
        seq, order_id, product_name, unit_price,
        median(unit_price) OVER (PARTITION BY product_name) AS median_price
    FROM first_orders
    WHERE product_name NOTNULL
)
QUALIFY abs(score) > 3.5
