-- uses: priced_orders
SELECT
    customer_tier, count(*) AS order_count, round_even(avg(cents), 0) / 100 AS average_order_value,
    (row_number() OVER (ORDER BY average_order_value DESC, customer_tier))::INTEGER AS position
FROM priced_orders
WHERE customer_tier NOTNULL
GROUP BY customer_tier
