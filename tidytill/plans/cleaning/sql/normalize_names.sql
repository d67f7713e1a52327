-- uses: parsed_orders, lower_case_names
SELECT seq, customer_name, product_name, c.lower_case AS customer_key, p.lower_case AS product_key
FROM parsed_orders
LEFT JOIN lower_case_names AS c ON c.name = customer_name
LEFT JOIN lower_case_names AS p ON p.name = product_name
