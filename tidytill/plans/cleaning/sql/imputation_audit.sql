-- uses: fill_methods
SELECT field_name, method, count(*) AS filled_cells, count(*) FILTER (kept) AS filled_in_kept_orders
FROM fill_methods UNPIVOT (method FOR field_name IN (COLUMNS(* EXCLUDE (seq, kept))))
WHERE method != 'given'
GROUP BY ALL
