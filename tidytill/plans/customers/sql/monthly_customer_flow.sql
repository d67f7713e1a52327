-- uses: priced_orders
WITH active AS (
    SELECT customer_id, date_trunc('month', order_date) AS month, sum(amount) AS spent
    FROM priced_orders GROUP BY ALL
),
classified AS (
    SELECT
        *,
        CASE
            WHEN month = min(month) OVER (PARTITION BY customer_id) THEN 'new'
            WHEN (customer_id, month - INTERVAL 1 MONTH)
                IN (SELECT (customer_id, month) FROM active) THEN 'retained'
            ELSE 'won_back'
        END AS status
    FROM active
)
SELECT
    strftime(month, '%Y-%m') AS order_month, status, count(*) AS customer_count,
    sum(spent)::DOUBLE AS revenue,
    100 * revenue / nullif(sum(sum(spent)) OVER (PARTITION BY month), 0) AS revenue_share_pct
FROM classified
GROUP BY month, status
