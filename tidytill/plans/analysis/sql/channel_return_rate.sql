SELECT
    channel, count(*) AS order_count, count(*) FILTER (returned = 1) AS returned_orders,
    round_even(returned_orders / order_count * 100 * 100, 0) / 100 AS return_rate_pct,
    (row_number() OVER (ORDER BY return_rate_pct DESC, channel))::INTEGER AS position
FROM order_history
WHERE channel NOTNULL
GROUP BY channel
