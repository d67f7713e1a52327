-- The names of the 19 order fields, also if there are no orders.
SELECT field_name
FROM (SELECT count(COLUMNS(* EXCLUDE (seq, received_at))) FROM raw_orders)
UNPIVOT (filled FOR field_name IN (COLUMNS(*)))
