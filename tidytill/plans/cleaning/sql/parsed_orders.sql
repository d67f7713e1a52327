-- Raw records with the parsed value of each field.
-- uses: order_cells
SELECT
    seq, received_at, f['order_id'] AS order_id, f['customer_id'] AS customer_id,
    f['customer_name'] AS customer_name, f['gender'] AS gender, f['age']::DOUBLE AS age,
    f['city'] AS city, f['state'] AS state, f['customer_tier'] AS customer_tier,
    f['signup_date']::TIMESTAMP AS signup_date, f['order_date']::TIMESTAMP AS order_date,
    f['product_name'] AS product_name, f['product_category'] AS product_category,
    f['quantity']::DOUBLE AS quantity, f['unit_price']::DOUBLE AS unit_price,
    f['discount_pct']::DOUBLE AS discount_pct, f['payment_method'] AS payment_method,
    f['channel'] AS channel, f['rating']::DOUBLE AS rating, f['returned']::BIGINT AS returned
FROM (
    SELECT seq, received_at, map_from_entries(list((field_name, parsed))) AS f
    FROM order_cells
    GROUP BY seq, received_at
)
