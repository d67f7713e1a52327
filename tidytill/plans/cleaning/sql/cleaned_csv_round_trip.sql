-- uses: missing_tokens
SELECT
    row_number() OVER (ORDER BY o.order_date, o.order_id) AS position,
    * REPLACE (
        if(order_id IN (FROM missing_tokens), NULL, order_id) AS order_id,
        if(customer_id IN (FROM missing_tokens), NULL, customer_id) AS customer_id,
        if(customer_name IN (FROM missing_tokens), NULL, customer_name) AS customer_name,
        if(product_name IN (FROM missing_tokens), NULL, product_name) AS product_name,
        if(product_category IN (FROM missing_tokens), NULL, product_category) AS product_category
    )
FROM order_history AS o
