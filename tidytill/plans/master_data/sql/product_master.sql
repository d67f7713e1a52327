-- uses: first_orders
SELECT
    product_name,
    count(*) AS order_count,
    usual AS product_category,
    count(*) FILTER (o.product_category = usual) AS agreeing_orders,
    count(*) FILTER (o.product_category != usual) AS disagreeing_orders,
    min(unit_price) AS min_price,
    median(unit_price) AS median_price,
    max(unit_price) AS max_price
FROM first_orders AS o JOIN (
    SELECT product_name, mode(product_category ORDER BY product_category) AS usual
    FROM first_orders GROUP BY ALL
) USING (product_name)
GROUP BY product_name, usual
