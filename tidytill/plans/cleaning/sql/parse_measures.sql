-- uses: parsed_orders
SELECT seq, age, quantity, unit_price, discount_pct, rating, out_of_range
FROM parsed_orders JOIN (
    SELECT seq, count(*) FILTER (number NOT BETWEEN low AND high)::INTEGER AS out_of_range
    FROM order_cells
    GROUP BY seq
) USING (seq)
