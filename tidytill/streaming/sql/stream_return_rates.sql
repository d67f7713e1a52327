-- uses: latest_versions
SELECT
    window_start, channel, count(*) AS order_count,
    count(*) FILTER (returned = 1) AS returned_orders, 100 * avg(returned) AS return_rate_pct
FROM (SELECT *, order_date::DATE - unnest(range(7))::INTEGER AS window_start FROM latest_versions)
GROUP BY ALL
