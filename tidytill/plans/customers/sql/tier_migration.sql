SELECT
    tiers[1] AS from_label, tiers[-1] AS to_label, count(*) AS customer_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY tiers[1]) AS share_pct
FROM (
    SELECT list(customer_tier ORDER BY order_date, order_id) AS tiers
    FROM order_history GROUP BY customer_id
)
GROUP BY 1, 2
