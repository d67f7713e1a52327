-- uses: parsed_orders
SELECT
    seq,
    order_id NOTNULL AND customer_id NOTNULL AND signup_date NOTNULL AND order_date NOTNULL
        AS accepted,
    * EXCLUDE (seq, received_at)
FROM parsed_orders
