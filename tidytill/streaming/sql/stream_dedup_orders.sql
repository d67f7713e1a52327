-- uses: written_orders
SELECT seq, received_at, count(*) OVER same_id AS copies, * EXCLUDE (seq, received_at)
FROM written_orders
WINDOW same_id AS (PARTITION BY order_id)
QUALIFY seq = min(seq) OVER same_id
