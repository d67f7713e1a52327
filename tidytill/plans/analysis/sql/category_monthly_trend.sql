-- uses: priced_orders
WITH grid AS (
    SELECT product_category, strftime(unnest((
        SELECT generate_series(
            date_trunc('month', min(order_date)), max(order_date), INTERVAL 1 MONTH
        ) FROM order_history
    )), '%Y-%m') AS order_month
    FROM (SELECT DISTINCT product_category FROM order_history WHERE product_category NOTNULL)
),
monthly AS (
    SELECT product_category, order_month, coalesce(sum(amount), 0)::DOUBLE AS revenue
    FROM grid LEFT JOIN priced_orders USING (product_category, order_month)
    GROUP BY ALL
)
SELECT
    *,
    100 * (revenue / nullif(lag(revenue) OVER in_time, 0) - 1) AS month_change_pct,
    100 * (revenue / nullif(lag(revenue, 12) OVER in_time, 0) - 1) AS year_change_pct,
    (revenue + lag(revenue) OVER in_time + lag(revenue, 2) OVER in_time) / 3 AS moving_average,
    avg(revenue) OVER (PARTITION BY product_category, order_month[6:])
        / nullif(avg(revenue) OVER (PARTITION BY product_category), 0) AS seasonal_index
FROM monthly
WINDOW in_time AS (PARTITION BY product_category ORDER BY order_month)
