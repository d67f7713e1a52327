-- uses: iqr_outliers
WITH totals AS (
    SELECT
        count(*) AS order_count, coalesce(sum(amount), 0)::DOUBLE AS total_revenue,
        round_even(avg(cents), 0) / 100 AS average_order_value,
        (SELECT count(*) FROM iqr_outliers) AS outlier_orders
    FROM priced_orders
)
SELECT
    order_count, total_revenue, average_order_value, q1, q3, q3 - q1 AS iqr, upper_fence,
    outlier_orders,
    round_even(outlier_orders / nullif(order_count, 0) * 100 * 100, 0) / 100 AS outlier_pct,
    format('{:,.2f}', total_revenue) AS total_revenue_text,
    format('{:,.2f}', average_order_value) AS average_order_value_text,
    format('{:.2f}%', outlier_pct) AS outlier_pct_text
FROM totals POSITIONAL JOIN order_value_fence
