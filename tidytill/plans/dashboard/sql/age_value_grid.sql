-- uses: binned_orders
SELECT
    customer_tier, age, bin AS value_bin, count(*) AS order_count,
    avg(discount_pct) AS average_discount_pct
FROM binned_orders
GROUP BY ALL
