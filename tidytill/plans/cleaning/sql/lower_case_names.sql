-- Each tidy customer or product name with its lower-case form.
-- uses: order_cells
SELECT DISTINCT tidy AS name, lower_case FROM order_cells WHERE suffix(field_name, '_name')
