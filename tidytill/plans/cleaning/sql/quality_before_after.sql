-- uses: order_cells, clean_orders
SELECT
    column_name,
    if(
        suffix(column_name, '_amount') OR column_name IN ('age_group', 'order_month'),
        NULL,
        (SELECT count(*) FROM order_cells WHERE field_name = column_name AND text IS NULL)
    ) AS missing_before,
    missing_after
FROM (SELECT count(*) - count(COLUMNS(*)) FROM clean_orders)
UNPIVOT (missing_after FOR column_name IN (COLUMNS(*)))
