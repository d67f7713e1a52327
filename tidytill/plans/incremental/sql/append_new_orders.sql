SELECT * EXCLUDE (update_id, updated_at), update_id
FROM order_updates ANTI JOIN order_history USING (order_id)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at, update_id) = 1
