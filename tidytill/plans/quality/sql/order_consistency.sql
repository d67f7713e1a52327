WITH offenders AS (
    SELECT
        if(gross_amount != gross, order_id, NULL) AS wrong_gross_amount,
        if(discount_amount != discount, order_id, NULL) AS wrong_discount_amount,
        if(net_amount != round_even((gross - discount) * 100, 0) / 100, order_id, NULL)
            AS wrong_net_amount,
        if(age NOT BETWEEN age_group[:2]::INTEGER AND age_group[4:]::INTEGER, order_id, NULL)
            AS wrong_age_group,
        if(order_month != strftime(order_date, '%Y-%m'), order_id, NULL) AS wrong_order_month,
        if(order_date::DATE < signup_date::DATE, order_id, NULL) AS ordered_before_signup,
        if(o.state != l.state, order_id, NULL) AS state_contradicts_city
    FROM (
        SELECT
            *, round_even(quantity * unit_price * 100, 0) / 100 AS gross,
            round_even(gross * discount_pct / 100 * 100, 0) / 100 AS discount
        FROM order_history
    ) AS o
    LEFT JOIN city_states AS l USING (city)
)
SELECT rule, found.order_count, found.first_order_id
FROM (SELECT {order_count: count(COLUMNS(*)), first_order_id: min(COLUMNS(*))} FROM offenders)
UNPIVOT (found FOR rule IN (COLUMNS(*)))
