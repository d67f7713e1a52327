-- uses: priced_orders
SELECT
    age_group, gender, customer_tier, count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count, sum(amount)::DOUBLE AS revenue,
    median(net_amount) AS median_order_value, avg(rating) AS average_rating,
    100 * avg(returned) AS return_rate_pct
FROM priced_orders
GROUP BY ALL
