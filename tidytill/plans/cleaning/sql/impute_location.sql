-- uses: every_order AS first_orders, fill_steps
SELECT
    seq,
    city_3 AS city,
    state_4 AS state,
    CASE
        WHEN s.city NOTNULL THEN 'given' WHEN city_1 NOTNULL THEN 'customer'
        WHEN city_2 NOTNULL THEN 'state' WHEN city_3 NOTNULL THEN 'overall'
    END AS city_source,
    CASE
        WHEN s.state NOTNULL THEN 'given' WHEN state_1 NOTNULL THEN 'lookup'
        WHEN state_2 NOTNULL THEN 'customer' WHEN state_4 NOTNULL THEN 'lookup'
    END AS state_source
FROM fill_steps AS s
