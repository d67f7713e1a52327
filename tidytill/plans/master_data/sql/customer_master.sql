-- uses: first_orders
SELECT
    customer_id,
    count(*) AS order_count,
    mode(customer_name ORDER BY customer_name) AS customer_name,
    mode(gender ORDER BY gender) AS gender,
    mode(city ORDER BY city) AS city,
    mode(state ORDER BY state) AS state,
    mode(customer_tier ORDER BY customer_tier) AS customer_tier,
    mode(payment_method ORDER BY payment_method) AS payment_method,
    mode(channel ORDER BY channel) AS channel,
    median(age) AS age,
    min(signup_date) AS signup_date
FROM first_orders
WHERE customer_id NOTNULL
GROUP BY customer_id
