-- uses: customer_rfm_scores
WITH rescored AS (
    SELECT
        customer_id, recency_days, customer_id = 'CUS000000000' AS is_shared,
        1 + 5 * (rank() OVER (peers ORDER BY recency_days DESC) - 1) // count(*) OVER peers
            AS recency_score,
        1 + 5 * (rank() OVER (peers ORDER BY order_count) - 1) // count(*) OVER peers
            AS frequency_score,
        1 + 5 * (rank() OVER (peers ORDER BY revenue) - 1) // count(*) OVER peers AS monetary_score
    FROM customer_rfm_scores
    WINDOW peers AS (PARTITION BY customer_id = 'CUS000000000')
),
customers AS (
    SELECT
        *,
        CASE
            WHEN is_shared THEN 'Shared accounts'
            WHEN least(recency_score, frequency_score, monetary_score) >= 4 THEN 'Champions'
            WHEN recency_score >= 3 AND frequency_score >= 3 THEN 'Loyal'
            WHEN recency_score >= 3 AND monetary_score >= 4 THEN 'Big spenders'
            WHEN recency_score >= 3 THEN 'Recent'
            WHEN greatest(frequency_score, monetary_score) >= 4 THEN 'At risk'
            WHEN recency_score = 2 THEN 'Cooling'
            ELSE 'Lapsed'
        END AS segment
    FROM rescored JOIN (
        SELECT customer_id, count(*) AS orders, sum(amount) AS spent, sum(returned) AS returns
        FROM priced_orders GROUP BY ALL
    ) USING (customer_id)
)
SELECT
    segment,
    count(*) AS customer_count,
    100 * count(*) / sum(count(*)) OVER () AS customer_share_pct,
    sum(orders)::BIGINT AS order_count,
    sum(spent)::DOUBLE AS revenue,
    100 * sum(spent)::DOUBLE / nullif(sum(sum(spent)) OVER (), 0) AS revenue_share_pct,
    sum(spent)::DOUBLE / sum(orders) AS average_order_value,
    avg(recency_days) AS average_recency_days,
    100 * count(*) FILTER (orders > 1) / count(*) AS repeat_customer_pct,
    100 * sum(returns) / sum(orders) AS return_rate_pct,
    (row_number() OVER (ORDER BY sum(spent) DESC, segment))::INTEGER AS position
FROM customers
GROUP BY segment
