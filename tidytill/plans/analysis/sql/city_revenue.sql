-- uses: priced_orders
SELECT
    city, sum(amount)::DOUBLE AS revenue,
    (row_number() OVER (ORDER BY revenue DESC, city))::INTEGER AS position
FROM priced_orders
WHERE city NOTNULL
GROUP BY city
