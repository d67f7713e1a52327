-- uses: masked_orders AS first_orders, filled_values, fill_methods
WITH fills AS (
    FROM (SELECT seq, COLUMNS(* EXCLUDE (seq, order_id))::VARCHAR FROM filled_values)
    UNPIVOT INCLUDE NULLS (filled FOR field_name IN (COLUMNS(* EXCLUDE (seq))))
),
methods AS (
    FROM fill_methods
    UNPIVOT INCLUDE NULLS (method FOR field_name IN (COLUMNS(* EXCLUDE (seq, kept))))
),
hidden AS (
    SELECT
        *, abs(try_cast(filled AS DOUBLE) - if(low IS NULL, NULL, number)) AS error,
        coalesce(error = 0, filled = parsed) AS restored
    FROM order_cells JOIN fills USING (seq, field_name) JOIN methods USING (seq, field_name)
    WHERE parsed NOTNULL AND method IS DISTINCT FROM 'given'
)
SELECT
    field_name, coalesce(method, 'unfilled') AS method, count(*) AS hidden_cells,
    100 * count(*) FILTER (restored) / count(*) AS restored_pct, avg(error) AS mean_error
FROM hidden
GROUP BY 1, 2
