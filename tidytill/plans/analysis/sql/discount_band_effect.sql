SELECT
    product_category, (ceil(discount_pct / 10) * 10)::INTEGER AS discount_band,
    count(*) AS order_count, avg(quantity) AS average_quantity,
    avg(net_amount) AS average_order_value, 100 * avg(returned) AS return_rate_pct,
    category_correlation
FROM order_history JOIN (
    SELECT product_category,
        nullif(corr(discount_pct, net_amount), 'NaN'::DOUBLE) AS category_correlation
    FROM order_history GROUP BY ALL
) USING (product_category)
GROUP BY ALL
