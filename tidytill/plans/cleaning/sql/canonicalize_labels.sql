-- uses: parsed_orders
SELECT seq, gender, city, state, customer_tier, product_category, payment_method, channel, returned
FROM parsed_orders
