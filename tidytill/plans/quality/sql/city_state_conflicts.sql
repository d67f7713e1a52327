-- uses: parsed_orders
SELECT
    city, o.state, l.state AS expected_state, count(*) AS row_count,
    count(DISTINCT customer_id) AS customer_count, min(seq) AS first_seq
FROM parsed_orders AS o JOIN city_states AS l USING (city)
WHERE o.state != l.state
GROUP BY ALL
