-- The value of each fillable field after its last step.
-- uses: fill_steps
SELECT
    seq, order_id, customer_name_1 AS customer_name, gender_2 AS gender, city_3 AS city,
    state_4 AS state, customer_tier_2 AS customer_tier, payment_method_2 AS payment_method,
    channel_2 AS channel, returned_2 AS returned, product_category_1 AS product_category,
    age_2 AS age, quantity_2 AS quantity, unit_price_2 AS unit_price,
    discount_pct_2 AS discount_pct, rating_2 AS rating
FROM fill_steps
