-- Amounts and widths are whole hundredths of a cent, the narrowest width being five of them.
-- uses: priced_orders
WITH chosen AS (
    SELECT if(span = 0, 10000, min(width)) AS width
    FROM (
        SELECT span, unnest(flatten([
            [step * (10 ** power)::BIGINT FOR step IN [1, 2, 5]] FOR power IN range(16)
        ])) AS width
        FROM (SELECT (max(cents) - min(cents)) * 100 AS span FROM priced_orders)
    )
    WHERE width * 25 >= span
    GROUP BY span
),
binned AS (
    SELECT (FROM chosen) AS width, floor(cents * 100 / (FROM chosen))::BIGINT AS step
    FROM priced_orders
)
SELECT
    (row_number() OVER (ORDER BY step) - 1)::INTEGER AS bin, step * steps.width / 10000 AS bin_low,
    (step + 1) * steps.width / 10000 AS bin_high, count(binned.width) AS order_count
FROM (
    SELECT width, unnest(generate_series(min(step), max(step))) AS step FROM binned GROUP BY width
) AS steps
LEFT JOIN binned USING (step)
GROUP BY step, steps.width
