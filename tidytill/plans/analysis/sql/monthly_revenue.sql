-- uses: priced_orders
SELECT
    order_month, sum(amount)::DOUBLE AS revenue,
    (row_number() OVER (ORDER BY order_month))::INTEGER AS position
FROM priced_orders
GROUP BY order_month
