-- uses: parsed_orders
SELECT
    seq,
    coalesce(age, if(customer_id IS NULL, NULL, median(age) OVER customer)) AS age,
    coalesce(quantity, if(product_category IS NULL, NULL, median(quantity) OVER category))
        AS quantity,
    coalesce(unit_price, if(product_name IS NULL, NULL, median(unit_price) OVER product))
        AS unit_price,
    coalesce(discount_pct, if(channel IS NULL, NULL, median(discount_pct) OVER channel))
        AS discount_pct,
    coalesce(rating, if(product_category IS NULL, NULL, median(rating) OVER category)) AS rating
FROM parsed_orders
WINDOW
    customer AS (PARTITION BY customer_id),
    category AS (PARTITION BY product_category),
    product AS (PARTITION BY product_name),
    channel AS (PARTITION BY channel)
