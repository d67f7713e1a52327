-- The latest version of each order in the feed.
SELECT * EXCLUDE (update_id, updated_at), update_id
FROM order_updates
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, update_id DESC) = 1
