-- uses: stream_standardize_orders
SELECT
    received_at::DATE AS received_day,
    count(DISTINCT seq) AS row_count,
    count(*) - count(text) AS missing_cells,
    count(text) - count(parsed) AS invalid_cells,
    count(DISTINCT seq) FILTER (NOT accepted) AS unusable_rows,
    count(DISTINCT seq) FILTER (received_at::DATE - order_date::DATE > 7) AS late_rows
FROM order_cells JOIN stream_standardize_orders USING (seq)
GROUP BY 1
