-- uses: order_value_fence
SELECT DISTINCT
    update_id, order_id, customer_id, updated_at, net_amount,
    (SELECT upper_fence FROM order_value_fence) AS upper_fence
FROM order_updates
WHERE net_amount > (SELECT upper_fence FROM order_value_fence)
