-- uses: parsed_orders, dedup_rows
SELECT seq, order_id, reason, first_seq
FROM (
    SELECT
        seq, order_id, min(seq) OVER (PARTITION BY order_id) AS first_seq,
        CASE
            WHEN seq NOT IN (SELECT seq FROM dedup_rows) THEN 'duplicate_row'
            WHEN seq > first_seq THEN 'duplicate_order_id'
            WHEN order_id IS NULL THEN 'missing_order_id'
            WHEN customer_id IS NULL THEN 'missing_customer_id'
            WHEN order_date IS NULL THEN 'bad_order_date'
            WHEN signup_date IS NULL THEN 'bad_signup_date'
        END AS reason
    FROM parsed_orders
)
WHERE reason IS NOT NULL
