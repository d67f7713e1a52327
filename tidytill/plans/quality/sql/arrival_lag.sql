-- uses: parsed_orders
SELECT
    strftime(order_date, '%Y-%m') AS order_month, count(*) AS row_count,
    median(days) AS median_days, quantile_cont(days, 0.9) AS p90_days,
    quantile_cont(days, 0.99) AS p99_days, max(days)::DOUBLE AS max_days
FROM (SELECT order_date, received_at::DATE - order_date::DATE AS days FROM parsed_orders)
WHERE order_date NOTNULL
GROUP BY 1
