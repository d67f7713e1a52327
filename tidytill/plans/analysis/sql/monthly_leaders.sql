-- uses: priced_orders
SELECT
    order_month, count(*) AS order_count, count(DISTINCT customer_id) AS customer_count,
    median(net_amount) AS median_order_value,
    count(*) FILTER (cents > q[2] + 1.5 * (q[2] - q[1])) AS outlier_orders,
    any_value(product_category ORDER BY category_revenue DESC, product_category) AS top_category,
    first(city ORDER BY city_revenue DESC, city) AS top_city,
    mode(payment_method ORDER BY payment_method) AS top_payment_method
FROM (
    SELECT
        *,
        quantile_cont(cents, [0.25, 0.75]) OVER (PARTITION BY order_month) AS q,
        sum(amount) OVER (PARTITION BY order_month, product_category) AS category_revenue,
        sum(amount) OVER (PARTITION BY order_month, city) AS city_revenue
    FROM priced_orders
)
GROUP BY order_month
