-- uses: order_measures
WITH pairs AS (
    SELECT a.measure, b.measure AS other, nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS r
    FROM order_measures AS a JOIN order_measures AS b USING (order_id)
    GROUP BY ALL
)
SELECT
    measure, r['age'] AS age, r['quantity'] AS quantity, r['unit_price'] AS unit_price,
    r['discount_pct'] AS discount_pct, r['rating'] AS rating, r['gross_amount'] AS gross_amount,
    r['discount_amount'] AS discount_amount, r['net_amount'] AS net_amount
FROM unnest([
    'age', 'quantity', 'unit_price', 'discount_pct', 'rating', 'gross_amount', 'discount_amount',
    'net_amount'
]) AS measures (measure)
LEFT JOIN (
    SELECT measure, map_from_entries(list((other, round_even(r * 100, 0) / 100))) AS r
    FROM pairs GROUP BY measure
) USING (measure)
