-- uses: first_orders
SELECT order_id, f.seq AS first_seq, u.seq AS usable_seq, u.customer_id, u.signup_date, u.order_date
FROM first_orders AS f JOIN parsed_orders AS u USING (order_id)
WHERE u.customer_id NOTNULL AND u.signup_date NOTNULL AND u.order_date NOTNULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY u.seq) = 1 AND u.seq > f.seq
