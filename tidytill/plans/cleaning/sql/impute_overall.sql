-- uses: parsed_orders
SELECT
    seq,
    coalesce(gender, (SELECT mode(gender ORDER BY gender) FROM parsed_orders)) AS gender,
    coalesce(city, (SELECT mode(city ORDER BY city) FROM parsed_orders)) AS city,
    coalesce(customer_tier, (SELECT mode(customer_tier ORDER BY customer_tier) FROM parsed_orders))
        AS customer_tier,
    coalesce(
        payment_method, (SELECT mode(payment_method ORDER BY payment_method) FROM parsed_orders)
    ) AS payment_method,
    coalesce(channel, (SELECT mode(channel ORDER BY channel) FROM parsed_orders)) AS channel,
    coalesce(age, median(age) OVER ()) AS age,
    coalesce(quantity, median(quantity) OVER ()) AS quantity,
    coalesce(unit_price, median(unit_price) OVER ()) AS unit_price,
    coalesce(discount_pct, median(discount_pct) OVER ()) AS discount_pct,
    coalesce(rating, median(rating) OVER ()) AS rating,
    coalesce(returned, 0) AS returned
FROM parsed_orders
