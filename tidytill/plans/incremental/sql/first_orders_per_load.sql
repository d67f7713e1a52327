-- The parsed first copy of each order id within each month of receipt.
-- uses: parsed_orders
SELECT *, strftime(received_at, '%Y-%m') AS load_month
FROM parsed_orders
QUALIFY row_number() OVER (PARTITION BY load_month, order_id ORDER BY seq) = 1
