-- Every parsed record, repeats included, the whole table being one load.
-- uses: parsed_orders
SELECT *, 'all' AS load_month FROM parsed_orders
