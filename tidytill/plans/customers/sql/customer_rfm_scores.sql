-- uses: priced_orders
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
        AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INTEGER
        AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS monetary_score
FROM (
    SELECT
        customer_id,
        (max(max(order_date::DATE)) OVER () - max(order_date::DATE))::INTEGER AS recency_days,
        count(*) AS order_count, sum(amount)::DOUBLE AS revenue
    FROM priced_orders
    GROUP BY customer_id
)
