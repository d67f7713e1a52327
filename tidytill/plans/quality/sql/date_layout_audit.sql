-- uses: order_cells
SELECT
    field_name,
    if(text IS NULL, 'missing', coalesce(layout, 'unreadable')) AS layout,
    count(*) AS row_count,
    count(*) FILTER (
        layout IN ('d/M/yyyy', 'd-M-yyyy') AND day(moment) <= 12 AND day(moment) != month(moment)
    ) AS ambiguous_count
FROM order_cells
WHERE suffix(field_name, '_date')
GROUP BY 1, 2
