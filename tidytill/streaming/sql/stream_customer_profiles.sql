-- uses: parsed_orders
SELECT
    customer_id,
    count(*) AS row_count,
    max(received_at) AS last_received_at,
    mode(city ORDER BY city) AS city,
    mode(customer_tier ORDER BY customer_tier) AS customer_tier,
    mode(payment_method ORDER BY payment_method) AS payment_method,
    mode(channel ORDER BY channel) AS channel,
    median(age) AS age
FROM parsed_orders
WHERE customer_id NOTNULL
GROUP BY customer_id
