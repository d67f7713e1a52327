-- uses: priced_orders
WITH RECURSIVE trimmed (product_category, all_orders, passes, fence, kept, shrank) AS (
    SELECT product_category, count(*), 0, NULL::DOUBLE, list(cents), true
    FROM priced_orders WHERE product_category NOTNULL GROUP BY ALL
    UNION ALL
    SELECT
        product_category, all_orders, passes + 1, next_fence,
        [c FOR c IN kept IF c <= next_fence], list_max(kept) > next_fence
    FROM (
        SELECT
            *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
            list_aggregate(kept, 'quantile_cont', 0.75) AS q3, q3 + 1.5 * (q3 - q1) AS next_fence
        FROM trimmed WHERE shrank
    )
)
SELECT
    product_category, passes - 1 AS rounds, len(kept) AS kept_orders,
    all_orders - len(kept) AS removed_orders, fence / 100 AS final_fence,
    list_avg(kept) / 100 AS kept_average
FROM trimmed
WHERE NOT shrank
