-- uses: first_orders_per_load AS first_orders, cleaned_loads
SELECT * EXCLUDE (seq, load_month), load_month
FROM cleaned_loads
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY load_month) = 1
