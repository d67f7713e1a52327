-- uses: parsed_orders
WITH usual AS (
    SELECT
        customer_id,
        mode(gender ORDER BY gender) AS gender,
        mode(city ORDER BY city) AS city,
        mode(customer_tier ORDER BY customer_tier) AS customer_tier,
        mode(payment_method ORDER BY payment_method) AS payment_method,
        mode(channel ORDER BY channel) AS channel,
        median(age) AS age,
        median(unit_price) AS unit_price
    FROM order_history
    GROUP BY ROLLUP (customer_id)
),
products AS (
    SELECT
        product_name, mode(product_category ORDER BY product_category) AS product_category,
        median(unit_price) AS unit_price
    FROM order_history
    GROUP BY product_name
)
SELECT
    seq,
    coalesce(o.gender, c.gender, overall.gender) AS gender,
    coalesce(o.city, c.city, overall.city) AS city,
    coalesce(o.customer_tier, c.customer_tier, overall.customer_tier) AS customer_tier,
    coalesce(o.payment_method, c.payment_method, overall.payment_method) AS payment_method,
    coalesce(o.channel, c.channel, overall.channel) AS channel,
    coalesce(o.age, c.age, overall.age) AS age,
    coalesce(o.product_category, p.product_category) AS product_category,
    coalesce(o.unit_price, p.unit_price, overall.unit_price) AS unit_price
FROM (
    SELECT *, (SELECT u FROM usual AS u WHERE u.customer_id IS NULL) AS overall FROM parsed_orders
) AS o
LEFT JOIN usual AS c USING (customer_id)
LEFT JOIN products AS p USING (product_name)
