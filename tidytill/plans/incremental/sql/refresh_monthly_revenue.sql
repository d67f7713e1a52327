-- uses: merge_order_updates
SELECT
    order_month, count(before) AS orders_before, count(after) AS orders_after,
    coalesce(sum(before), 0)::DOUBLE AS revenue_before,
    coalesce(sum(after), 0)::DOUBLE AS revenue_after,
    sum(coalesce(after, -before))::DOUBLE AS revenue_change
FROM (
    SELECT order_month, net_amount::DECIMAL(18, 2) AS before FROM order_history
    UNION ALL BY NAME
    SELECT order_month, net_amount::DECIMAL(18, 2) AS after FROM merge_order_updates
)
GROUP BY order_month
