-- uses: order_cells
SELECT
    order_id, field_name, count(*) AS value_count, min(seq) AS first_seq,
    list(seq ORDER BY seq)[2] AS conflict_seq
FROM (
    SELECT order_id, field_name, parsed, min(seq) AS seq
    FROM order_cells JOIN written_orders USING (seq)
    WHERE order_id NOTNULL AND parsed NOTNULL
    GROUP BY ALL
)
GROUP BY order_id, field_name
HAVING count(*) > 1
