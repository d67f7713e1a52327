-- uses: priced_orders
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM (
        SELECT customer_id, date_trunc('month', min(signup_date)) AS cohort
        FROM order_history GROUP BY ALL
    )
)
SELECT
    strftime(cohort, '%Y-%m') AS cohort_month,
    date_diff('month', cohort, order_date)::INTEGER AS months_since_signup, cohort_size,
    count(DISTINCT customer_id) AS active_customers,
    100 * active_customers / cohort_size AS retention_pct, sum(amount)::DOUBLE AS revenue
FROM priced_orders JOIN cohorts USING (customer_id)
GROUP BY 1, 2, 3
