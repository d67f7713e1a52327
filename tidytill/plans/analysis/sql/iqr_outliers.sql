-- uses: order_value_fence
SELECT
    row_number() OVER (ORDER BY net_amount DESC, order_id) AS position,
    (SELECT upper_fence FROM order_value_fence) AS upper_fence,
    *
FROM order_history
WHERE net_amount > (SELECT upper_fence FROM order_value_fence)
