WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_name) AS buyers
    FROM (SELECT DISTINCT customer_id, product_name FROM order_history)
    WHERE product_name NOTNULL AND customer_id != 'CUS000000000'
)
SELECT
    a.product_name,
    (row_number() OVER (
        PARTITION BY a.product_name ORDER BY count(*) / b.buyers DESC, b.product_name
    ))::INTEGER AS position,
    b.product_name AS partner_name, a.buyers AS product_buyers, b.buyers AS partner_buyers,
    count(*) AS shared_buyers, 100 * count(*) / a.buyers AS confidence_pct,
    (SELECT count(DISTINCT customer_id) FROM bought) * count(*) / (a.buyers * b.buyers) AS lift
FROM bought AS a JOIN bought AS b ON a.customer_id = b.customer_id AND a.product_name != b.product_name
GROUP BY a.product_name, b.product_name, a.buyers, b.buyers
HAVING count(*) >= 5
QUALIFY position <= 5
