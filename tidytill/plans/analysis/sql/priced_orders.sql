-- The order history with each order's value as an exact decimal and in cents.
SELECT *, net_amount::DECIMAL(18, 2) AS amount, round(net_amount * 100) AS cents FROM order_history
