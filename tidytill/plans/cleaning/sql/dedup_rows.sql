-- uses: written_orders
SELECT min(seq) AS seq, count(*) AS copies, * EXCLUDE (seq, received_at)
FROM written_orders
GROUP BY ALL
