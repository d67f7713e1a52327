SELECT
    product_category, count(*) AS order_count,
    round_even(avg(rating * 100), 0) / 100 AS average_rating,
    (row_number() OVER (ORDER BY average_rating DESC, product_category))::INTEGER AS position
FROM order_history
WHERE product_category NOTNULL
GROUP BY product_category
