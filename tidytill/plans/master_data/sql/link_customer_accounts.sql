-- uses: parsed_orders, lower_case_names
WITH RECURSIVE clues AS (
    SELECT customer_id, [order_id] AS clue FROM parsed_orders WHERE order_id NOTNULL
    UNION
    SELECT customer_id, [lower_case, signup_date::DATE::VARCHAR]
    FROM parsed_orders JOIN lower_case_names ON name = customer_name
    WHERE name != '' AND signup_date NOTNULL
),
links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM clues AS a JOIN clues AS b USING (clue)
    WHERE one != other
),
reached (customer_id, account) AS (
    SELECT DISTINCT customer_id, customer_id FROM parsed_orders WHERE customer_id NOTNULL
    UNION
    SELECT customer_id, other FROM reached JOIN links ON one = account
)
SELECT customer_id, min(account) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
