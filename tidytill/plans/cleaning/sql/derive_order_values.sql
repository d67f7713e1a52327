-- uses: parsed_orders
SELECT
    *,
    round_even(quantity * unit_price * 100, 0) / 100 AS gross_amount,
    round_even(gross_amount * discount_pct / 100 * 100, 0) / 100 AS discount_amount,
    round_even((gross_amount - discount_amount) * 100, 0) / 100 AS net_amount,
    CASE
        WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 45 THEN '35-44'
        WHEN age < 55 THEN '45-54' WHEN age < 71 THEN '55-70'
    END AS age_group
FROM (
    SELECT
        seq, round_even(age, 0)::BIGINT AS age, round_even(quantity, 0)::BIGINT AS quantity,
        round_even(unit_price * 100, 0) / 100 AS unit_price,
        round_even(discount_pct * 100, 0) / 100 AS discount_pct,
        round_even(rating * 10, 0) / 10 AS rating
    FROM parsed_orders
)
