WITH sold AS (
    SELECT
        order_month, strftime((order_month || '-01')::DATE + INTERVAL 1 YEAR, '%Y-%m') AS year_later,
        product_name, sum(quantity) AS q,
        sum(gross_amount::DECIMAL(18, 2)) AS g, sum(net_amount::DECIMAL(18, 2)) AS n
    FROM order_history
    GROUP BY ALL
),
steps AS (
    SELECT
        coalesce(a.order_month, b.year_later) AS order_month,
        sum(b.n)::DOUBLE AS prior_revenue,
        sum((a.q - b.q) * b.g / b.q) AS volume_effect,
        sum(a.g - a.q * b.g / b.q) AS price_effect,
        sum((b.g - b.n) - (a.g - a.n))::DOUBLE AS discount_effect,
        sum(if(b.q IS NULL, a.n, 0))::DOUBLE AS gained_revenue,
        sum(if(a.q IS NULL, b.n, 0))::DOUBLE AS lost_revenue,
        sum(a.n)::DOUBLE AS revenue
    FROM sold AS a FULL JOIN sold AS b
        ON a.order_month = b.year_later AND a.product_name IS NOT DISTINCT FROM b.product_name
    GROUP BY 1
)
SELECT
    order_month, prior_revenue,
    CASE WHEN abs(COLUMNS('effect')) >= 0.001 THEN COLUMNS('effect') ELSE 0 END,
    gained_revenue, lost_revenue, revenue
FROM steps
WHERE prior_revenue NOTNULL AND revenue NOTNULL
