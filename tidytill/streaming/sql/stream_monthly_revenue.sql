-- uses: latest_versions
SELECT
    order_month, product_category, count(*) AS order_count,
    sum(net_amount::DECIMAL(18, 2))::DOUBLE AS revenue
FROM latest_versions
WHERE product_category NOTNULL
GROUP BY ALL
