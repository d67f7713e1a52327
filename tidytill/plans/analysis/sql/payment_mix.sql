SELECT
    payment_method, order_count, round_even(share * 100, 0) / 100 AS share_pct,
    round_even(share * 10, 0) / 10 AS pie_pct,
    (row_number() OVER (ORDER BY order_count DESC, payment_method))::INTEGER AS position
FROM (
    SELECT payment_method, count(*) AS order_count, count(*) / sum(count(*)) OVER () * 100 AS share
    FROM order_history
    WHERE payment_method NOTNULL
    GROUP BY payment_method
)
