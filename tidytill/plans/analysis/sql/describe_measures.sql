WITH measures AS (
    SELECT
        age, quantity, unit_price, discount_pct, rating, gross_amount, discount_amount, net_amount
    FROM order_history
)
SELECT statistic, round_even(COLUMNS(* EXCLUDE (statistic))::DOUBLE * 100, 0) / 100
FROM (
    SELECT 'count' AS statistic, count(COLUMNS(*)) FROM measures
    UNION ALL SELECT 'mean', avg(COLUMNS(*)) FROM measures
    UNION ALL SELECT 'std', stddev_samp(COLUMNS(*)) FROM measures
    UNION ALL SELECT 'min', min(COLUMNS(*)) FROM measures
    UNION ALL SELECT '25%', quantile_cont(COLUMNS(*), 0.25) FROM measures
    UNION ALL SELECT '50%', quantile_cont(COLUMNS(*), 0.5) FROM measures
    UNION ALL SELECT '75%', quantile_cont(COLUMNS(*), 0.75) FROM measures
    UNION ALL SELECT 'max', max(COLUMNS(*)) FROM measures
)
