-- uses: city_revenue
SELECT
    city,
    (row_number() OVER (PARTITION BY city ORDER BY sum(amount) DESC, product_name))::INTEGER
        AS position,
    product_name, count(*) AS order_count, sum(amount)::DOUBLE AS revenue,
    100 * sum(amount)::DOUBLE / nullif(c.revenue, 0) AS share_pct
FROM priced_orders JOIN (SELECT city, revenue FROM city_revenue) AS c USING (city)
WHERE product_name NOTNULL
GROUP BY city, product_name, c.revenue
QUALIFY position <= 5
