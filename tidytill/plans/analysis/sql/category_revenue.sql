-- uses: priced_orders
SELECT
    product_category, sum(amount)::DOUBLE AS revenue,
    (row_number() OVER (ORDER BY revenue DESC, product_category))::INTEGER AS position
FROM priced_orders
WHERE product_category NOTNULL
GROUP BY product_category
