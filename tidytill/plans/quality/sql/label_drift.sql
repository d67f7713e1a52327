-- uses: first_orders
WITH sides AS (
    SELECT incoming, gender, city, state, customer_tier, product_category, payment_method, channel
    FROM (
        SELECT *, true AS incoming FROM first_orders
        UNION ALL BY NAME
        SELECT *, false AS incoming FROM order_history
    )
),
counts AS (
    SELECT
        field_name, label, count(*) FILTER (incoming) AS incoming_count,
        count(*) FILTER (NOT incoming) AS history_count
    FROM sides UNPIVOT (label FOR field_name IN (COLUMNS(* EXCLUDE (incoming))))
    GROUP BY ALL
)
SELECT
    *,
    100 * incoming_count / nullif(sum(incoming_count) OVER field, 0) AS incoming_pct,
    100 * history_count / nullif(sum(history_count) OVER field, 0) AS history_pct,
    incoming_pct - history_pct AS shift_points
FROM counts
WINDOW field AS (PARTITION BY field_name)
