-- uses: priced_orders
WITH days AS (
    SELECT
        customer_id, order_date::DATE AS day, count(*) AS orders, sum(amount) AS spent,
        last(city ORDER BY order_date, order_id) AS city,
        last(customer_tier ORDER BY order_date, order_id) AS customer_tier
    FROM priced_orders
    GROUP BY 1, 2
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY day)
        - row_number() OVER (PARTITION BY customer_id, city, customer_tier ORDER BY day) AS island
    FROM days
)
SELECT
    customer_id, (row_number() OVER in_time)::INTEGER AS version, city, customer_tier,
    min(day) AS valid_from, lead(min(day)) OVER in_time AS valid_to,
    sum(orders)::BIGINT AS order_count, sum(spent)::DOUBLE AS revenue
FROM islands
GROUP BY customer_id, city, customer_tier, island
WINDOW in_time AS (PARTITION BY customer_id ORDER BY min(day))
