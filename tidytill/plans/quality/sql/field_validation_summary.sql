-- uses: order_cells, order_field_names
SELECT
    field_name,
    count(seq) - count(text) AS missing_count,
    count(text) FILTER (parsed IS NULL AND (low IS NULL OR number IS NULL)) AS unreadable_count,
    count(*) FILTER (number < low) AS too_low_count,
    count(*) FILTER (number > high) AS too_high_count,
    count(parsed) AS valid_count
FROM order_field_names LEFT JOIN order_cells USING (field_name)
WHERE NOT suffix(field_name, '_id') AND NOT suffix(field_name, '_name')
GROUP BY field_name
