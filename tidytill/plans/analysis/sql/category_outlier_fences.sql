-- uses: order_value_fence
WITH fences AS (
    SELECT
        product_category, q[1] / 100 AS q1, q[2] / 100 AS median, q[3] / 100 AS q3,
        (q[3] + 1.5 * (q[3] - q[1])) / 100 AS upper_fence,
        (SELECT f.upper_fence FROM order_value_fence AS f) AS overall_fence
    FROM (
        SELECT product_category, quantile_cont(cents, [0.25, 0.5, 0.75]) AS q
        FROM priced_orders GROUP BY ALL
    )
)
SELECT
    product_category, count(*) AS order_count, q1, median, q3, upper_fence,
    count(*) FILTER (net_amount > upper_fence) AS outlier_orders,
    sum(if(net_amount > upper_fence, amount, 0))::DOUBLE AS outlier_revenue,
    count(*) FILTER (net_amount > upper_fence AND net_amount <= overall_fence) AS hidden_outliers
FROM priced_orders JOIN fences USING (product_category)
GROUP BY ALL
