-- uses: priced_orders
SELECT
    grouping(order_month, product_category, city, channel)::INTEGER AS level,
    order_month, product_category, city, channel, count(*) AS order_count,
    count(DISTINCT customer_id) AS customer_count,
    count(*) FILTER (returned = 1) AS returned_orders, sum(amount)::DOUBLE AS revenue
FROM priced_orders
GROUP BY CUBE (order_month, product_category, city, channel)
HAVING count(*) > 0 AND (product_category NOTNULL OR grouping(product_category) = 1)
