WITH terms AS (
    SELECT *, unnest(range(200))::INTEGER AS point
    FROM (
        SELECT
            net_amount, min(net_amount) OVER () AS low, max(net_amount) OVER () - low AS span,
            stddev_samp(net_amount) OVER () * pow(count(*) OVER (), -0.2) AS h
        FROM order_history
    )
    WHERE span > 0
),
curve AS (
    SELECT
        point, x, count(*) * span / 25 AS area,
        avg(exp(-0.5 * pow((x - net_amount) / h, 2)) / (h * sqrt(2 * pi()))) AS mean_kernel
    FROM (SELECT *, low + point * span / 199 AS x FROM terms)
    GROUP BY point, x, span
)
SELECT point, x, if(mean_kernel < 1e-100, 0, mean_kernel) AS density, density * area AS scaled
FROM curve
