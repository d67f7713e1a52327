-- uses: binned_orders
SELECT
    bin::INTEGER AS bin, (low + bin * (high - low) / 25) / 100 AS bin_low,
    (low + (bin + 1) * (high - low) / 25) / 100 AS bin_high, count(order_id) AS order_count
FROM (SELECT *, unnest(range(25)) AS bin FROM (SELECT DISTINCT low, high FROM binned_orders))
LEFT JOIN binned_orders USING (bin, low, high)
GROUP BY ALL
