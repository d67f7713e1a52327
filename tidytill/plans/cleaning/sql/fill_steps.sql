-- Each field after each step that fills it: field_1 after the first, field_2 after the second...
-- uses: first_orders
WITH state_lookup AS (
    SELECT o.*, coalesce(o.state, l.state) AS state_1
    FROM first_orders AS o LEFT JOIN city_states AS l USING (city)
),
customer_modes AS (
    SELECT
        o.*,
        coalesce(o.customer_name, m.customer_name) AS customer_name_1,
        coalesce(o.gender, m.gender) AS gender_1,
        coalesce(o.city, m.city) AS city_1,
        coalesce(o.state_1, m.state) AS state_2,
        coalesce(o.customer_tier, m.customer_tier) AS customer_tier_1,
        coalesce(o.payment_method, m.payment_method) AS payment_method_1,
        coalesce(o.channel, m.channel) AS channel_1,
        coalesce(o.returned, m.returned) AS returned_1
    FROM state_lookup AS o LEFT JOIN (
        SELECT
            load_month, customer_id,
            mode(customer_name ORDER BY customer_name) AS customer_name,
            mode(gender ORDER BY gender) AS gender,
            mode(city ORDER BY city) AS city,
            mode(state_1 ORDER BY state_1) AS state,
            mode(customer_tier ORDER BY customer_tier) AS customer_tier,
            mode(payment_method ORDER BY payment_method) AS payment_method,
            mode(channel ORDER BY channel) AS channel,
            mode(returned ORDER BY returned) AS returned
        FROM state_lookup GROUP BY ALL
    ) AS m USING (load_month, customer_id)
),
second_lookup AS (
    SELECT o.*, coalesce(state_2, l.state) AS state_3
    FROM customer_modes AS o LEFT JOIN city_states AS l ON l.city = city_1
),
other_modes AS (
    SELECT
        o.*,
        coalesce(city_1, s.usual) AS city_2,
        coalesce(product_category, p.usual) AS product_category_1
    FROM second_lookup AS o
    LEFT JOIN (
        SELECT load_month, state_3, mode(city_1 ORDER BY city_1) AS usual
        FROM second_lookup GROUP BY ALL
    ) AS s USING (load_month, state_3)
    LEFT JOIN (
        SELECT load_month, product_name, mode(product_category ORDER BY product_category) AS usual
        FROM second_lookup GROUP BY ALL
    ) AS p USING (load_month, product_name)
),
group_medians AS (
    SELECT
        *,
        coalesce(age, if(customer_id IS NULL, NULL, median(age) OVER customer)) AS age_1,
        coalesce(quantity, if(product_category_1 IS NULL, NULL, median(quantity) OVER category))
            AS quantity_1,
        coalesce(unit_price, if(product_name IS NULL, NULL, median(unit_price) OVER product))
            AS unit_price_1,
        coalesce(discount_pct, if(channel_1 IS NULL, NULL, median(discount_pct) OVER channel))
            AS discount_pct_1,
        coalesce(rating, if(product_category_1 IS NULL, NULL, median(rating) OVER category))
            AS rating_1
    FROM other_modes
    WINDOW
        customer AS (PARTITION BY load_month, customer_id),
        category AS (PARTITION BY load_month, product_category_1),
        product AS (PARTITION BY load_month, product_name),
        channel AS (PARTITION BY load_month, channel_1)
),
overall AS (
    SELECT
        o.*,
        coalesce(city_2, m.city) AS city_3,
        coalesce(payment_method_1, m.payment_method) AS payment_method_2,
        coalesce(channel_1, m.channel) AS channel_2,
        coalesce(customer_tier_1, m.customer_tier) AS customer_tier_2,
        coalesce(gender_1, m.gender) AS gender_2,
        coalesce(age_1, m.age) AS age_2,
        coalesce(quantity_1, m.quantity) AS quantity_2,
        coalesce(unit_price_1, m.unit_price) AS unit_price_2,
        coalesce(discount_pct_1, m.discount_pct) AS discount_pct_2,
        coalesce(rating_1, m.rating) AS rating_2
    FROM group_medians AS o JOIN (
        SELECT
            load_month,
            mode(city_2 ORDER BY city_2) AS city,
            mode(payment_method_1 ORDER BY payment_method_1) AS payment_method,
            mode(channel_1 ORDER BY channel_1) AS channel,
            mode(customer_tier_1 ORDER BY customer_tier_1) AS customer_tier,
            mode(gender_1 ORDER BY gender_1) AS gender,
            median(age_1) AS age,
            median(quantity_1) AS quantity,
            median(unit_price_1) AS unit_price,
            median(discount_pct_1) AS discount_pct,
            median(rating_1) AS rating
        FROM group_medians GROUP BY ALL
    ) AS m USING (load_month)
)
SELECT
    o.*,
    coalesce(state_3, l.state) AS state_4,
    coalesce(returned_1, 0) AS returned_2,
    order_id IS NOT NULL AND customer_id IS NOT NULL
        AND order_date IS NOT NULL AND signup_date IS NOT NULL AS kept
FROM overall AS o LEFT JOIN city_states AS l ON l.city = city_3
