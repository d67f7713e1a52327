-- uses: latest_versions
WITH before AS (
    FROM (SELECT net_amount::DECIMAL(18, 2) AS amount, COLUMNS(*)::VARCHAR FROM order_history)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (order_id, amount))))
),
after AS (
    FROM (SELECT net_amount::DECIMAL(18, 2) AS amount, COLUMNS(*)::VARCHAR FROM latest_versions)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (order_id, amount))))
)
SELECT
    column_name, count(*) AS order_count,
    sum(after.amount - before.amount)::DOUBLE AS revenue_change
FROM before JOIN after USING (order_id, column_name)
WHERE before.value IS DISTINCT FROM after.value
GROUP BY column_name
