-- Each order with its bin among 25 equal ones, and the ends of their range in cents.
-- uses: priced_orders
SELECT *, least((cents - low)::BIGINT * 25 // (high - low)::BIGINT, 24)::INTEGER AS bin
FROM (
    SELECT
        *, if(min(cents) OVER () = max(cents) OVER (), 50, 0) AS margin,
        min(cents) OVER () - margin AS low, max(cents) OVER () + margin AS high
    FROM priced_orders
)
