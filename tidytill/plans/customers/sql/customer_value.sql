-- uses: priced_orders
WITH gaps AS (
    SELECT customer_id, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap
    FROM (SELECT DISTINCT customer_id, order_date::DATE AS day FROM order_history)
)
SELECT
    customer_id, count(*) AS order_count, sum(amount)::DOUBLE AS revenue,
    avg(net_amount) AS average_order_value, 100 * avg(returned) AS return_rate_pct,
    min(order_date)::DATE AS first_order_day, max(order_date)::DATE AS last_order_day,
    any_value(product_category ORDER BY spent DESC, product_category) AS favorite_category,
    median_gap_days
FROM (
    SELECT *, sum(amount) OVER (PARTITION BY customer_id, product_category) AS spent
    FROM priced_orders
)
JOIN (SELECT customer_id, median(gap) AS median_gap_days FROM gaps GROUP BY ALL) USING (customer_id)
GROUP BY ALL
