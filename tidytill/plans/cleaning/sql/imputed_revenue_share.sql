-- uses: cleaned_loads
SELECT
    order_month,
    count(*) AS order_count,
    count(*) FILTER (imputed) AS imputed_orders,
    coalesce(sum(net_amount::DECIMAL(18, 2)), 0)::DOUBLE AS revenue,
    coalesce(sum(net_amount::DECIMAL(18, 2)) FILTER (imputed), 0)::DOUBLE AS imputed_revenue,
    100 * imputed_revenue / nullif(revenue, 0) AS imputed_pct
FROM cleaned_loads
JOIN (SELECT seq, quantity + unit_price + discount_pct IS NULL AS imputed FROM first_orders)
    USING (seq)
GROUP BY order_month
