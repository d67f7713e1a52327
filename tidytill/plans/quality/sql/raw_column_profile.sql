-- uses: order_cells, order_field_names
SELECT
    field_name AS column_name,
    count(seq) - count(text) AS missing_count,
    count(*) FILTER (tidy = '') AS blank_count,
    count(DISTINCT text) AS distinct_count,
    mode(text ORDER BY text) AS mode_value,
    coalesce(max(frequency), 0) AS mode_count,
    max(length(text))::INTEGER AS max_length
FROM order_field_names LEFT JOIN (
    SELECT *, count(text) OVER (PARTITION BY field_name, text) AS frequency FROM order_cells
) USING (field_name)
GROUP BY field_name
