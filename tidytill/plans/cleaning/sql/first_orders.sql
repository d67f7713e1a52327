-- The parsed first copy of each order id, the whole table being one load.
-- uses: parsed_orders
SELECT *, 'all' AS load_month
FROM parsed_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq) = 1
