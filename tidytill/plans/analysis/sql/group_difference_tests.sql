WITH tests AS (
    FROM unnest([
        'gender', 'age_group', 'city', 'customer_tier', 'product_category', 'payment_method',
        'channel', 'order_month'
    ]) AS labels (field_name), unnest(['net_amount', 'rating', 'returned']) AS measures (measure)
),
cells AS (
    SELECT
        field_name, measure, label, x,
        avg(x) OVER (PARTITION BY field_name, measure) AS centre,
        avg(x) OVER peers AS mean, min(x) OVER peers < max(x) OVER peers AS spread_inside
    FROM (SELECT * REPLACE (returned::DOUBLE AS returned) FROM order_history)
    UNPIVOT (label FOR field_name IN (
        gender, age_group, city, customer_tier, product_category, payment_method, channel,
        order_month
    ))
    UNPIVOT (x FOR measure IN (net_amount, rating, returned))
    WINDOW peers AS (PARTITION BY field_name, measure, label)
)
SELECT
    field_name, measure, count(x) AS order_count, count(DISTINCT label) AS group_count,
    if(min(x) < max(x), sum((mean - centre) ** 2) / sum((x - centre) ** 2), NULL)
        AS explained_share,
    if(
        group_count > 1 AND bool_or(spread_inside),
        sum((mean - centre) ** 2) / (group_count - 1)
            / (sum((x - mean) ** 2) / (order_count - group_count)),
        NULL
    ) AS f_statistic
FROM tests LEFT JOIN cells USING (field_name, measure)
GROUP BY field_name, measure
