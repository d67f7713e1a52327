-- uses: every_order AS first_orders, fill_steps
SELECT
    seq, customer_name_1 AS customer_name, gender_1 AS gender, city_1 AS city,
    coalesce(state, usual_state) AS state, customer_tier_1 AS customer_tier,
    product_category_1 AS product_category, payment_method_1 AS payment_method,
    channel_1 AS channel, returned_1 AS returned
FROM fill_steps LEFT JOIN (
    SELECT customer_id, mode(state ORDER BY state) AS usual_state FROM parsed_orders GROUP BY ALL
) USING (customer_id)
