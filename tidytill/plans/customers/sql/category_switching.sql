SELECT
    from_label, to_label, count(*) AS move_count,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY from_label) AS share_pct
FROM (
    SELECT
        first(product_category ORDER BY net_amount DESC, product_category) AS to_label,
        lag(to_label) OVER (PARTITION BY customer_id ORDER BY order_date::DATE) AS from_label
    FROM order_history
    WHERE product_category NOTNULL
    GROUP BY customer_id, order_date::DATE
)
WHERE from_label NOTNULL
GROUP BY from_label, to_label
