-- uses: priced_orders
SELECT
    customer_id, spent::DOUBLE AS revenue, row_number() OVER ranked AS position,
    (sum(spent) OVER ranked)::DOUBLE AS cumulative_revenue,
    100 * cumulative_revenue / nullif(sum(spent) OVER (), 0) AS cumulative_pct
FROM (SELECT customer_id, sum(amount) AS spent FROM priced_orders GROUP BY ALL)
WINDOW ranked AS (ORDER BY spent DESC, customer_id)
