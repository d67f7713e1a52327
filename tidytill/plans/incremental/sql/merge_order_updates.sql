-- uses: latest_versions
SELECT *, if(order_id IN (SELECT order_id FROM order_history), 'updated', 'inserted') AS action
FROM latest_versions
UNION ALL
SELECT *, NULL, 'kept' FROM order_history ANTI JOIN latest_versions USING (order_id)
