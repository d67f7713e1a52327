-- uses: parsed_orders, lower_case_names
WITH RECURSIVE placed AS (
    SELECT
        *, order_date::DATE AS day,
        min(seq) OVER (PARTITION BY
            customer_id, day, lower_case, age, city, quantity, unit_price, payment_method
        ) AS variant
    FROM parsed_orders JOIN lower_case_names ON name = product_name
    WHERE name != '' AND customer_id NOTNULL AND order_date NOTNULL
),
matches AS (
    SELECT a.seq AS one, b.seq AS other
    FROM placed AS a JOIN placed AS b USING (customer_id, day, lower_case)
    WHERE a.seq = a.variant AND b.seq = b.variant AND (
        a.age != b.age OR a.city != b.city OR a.quantity != b.quantity
        OR a.unit_price != b.unit_price OR a.payment_method != b.payment_method
    ) IS NOT TRUE
),
reached (variant, member) AS (
    FROM matches
    UNION
    SELECT variant, other FROM reached JOIN matches ON one = member
)
SELECT
    seq, order_id, first_seq, count(*) OVER purchase AS row_count,
    count(DISTINCT order_id) OVER purchase AS id_count
FROM placed JOIN (SELECT variant, min(member) AS first_seq FROM reached GROUP BY ALL) USING (variant)
WINDOW purchase AS (PARTITION BY first_seq)
QUALIFY row_count > 1
