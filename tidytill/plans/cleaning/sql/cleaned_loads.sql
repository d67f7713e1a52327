-- The cleaned orders, each with the seq and the load of its raw record.
-- uses: fill_steps
SELECT
    *,
    round_even(quantity * unit_price * 100, 0) / 100 AS gross_amount,
    round_even(gross_amount * discount_pct / 100 * 100, 0) / 100 AS discount_amount,
    round_even((gross_amount - discount_amount) * 100, 0) / 100 AS net_amount,
    CASE
        WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
        WHEN age < 55 THEN '45-54' WHEN age < 71 THEN '55-70'
    END AS age_group,
    strftime(order_date, '%Y-%m') AS order_month
FROM (
    SELECT
        seq, load_month, order_id, customer_id, customer_name_1 AS customer_name,
        gender_2 AS gender, round_even(age_2, 0)::BIGINT AS age, city_3 AS city, state_4 AS state,
        customer_tier_2 AS customer_tier, signup_date, order_date, product_name,
        product_category_1 AS product_category, round_even(quantity_2, 0)::BIGINT AS quantity,
        round_even(unit_price_2 * 100, 0) / 100 AS unit_price,
        round_even(discount_pct_2 * 100, 0) / 100 AS discount_pct,
        payment_method_2 AS payment_method, channel_2 AS channel,
        round_even(rating_2 * 10, 0) / 10 AS rating, returned_2 AS returned
    FROM fill_steps
    WHERE kept
)
