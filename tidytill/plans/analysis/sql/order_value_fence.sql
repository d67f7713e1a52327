-- The quartiles and upper fence of all order values, in one row.
-- uses: priced_orders
SELECT q[1] / 100 AS q1, q[2] / 100 AS q3, (q[2] + 1.5 * (q[2] - q[1])) / 100 AS upper_fence
FROM (SELECT quantile_cont(cents, [0.25, 0.75]) AS q FROM priced_orders)
