-- uses: export_fields
SELECT
    file_id, line_no, f IS NULL AS malformed, f['order_id'] AS order_id,
    f['customer_id'] AS customer_id, f['customer_name'] AS customer_name, f['gender'] AS gender,
    f['age'] AS age, f['city'] AS city, f['state'] AS state, f['customer_tier'] AS customer_tier,
    f['signup_date'] AS signup_date, f['order_date'] AS order_date,
    f['product_name'] AS product_name, f['product_category'] AS product_category,
    f['quantity'] AS quantity, f['unit_price'] AS unit_price, f['discount_pct'] AS discount_pct,
    f['payment_method'] AS payment_method, f['channel'] AS channel, f['rating'] AS rating,
    f['returned'] AS returned
FROM export_fields
