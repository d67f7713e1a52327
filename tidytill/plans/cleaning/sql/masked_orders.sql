-- The parsed first copies with a sixteenth of each fillable field hidden.
-- uses: first_orders AS known_orders
SELECT * REPLACE (
    if(lot[1] = '0', NULL, customer_name) AS customer_name,
    if(lot[2] = '0', NULL, gender) AS gender,
    if(lot[3] = '0', NULL, city) AS city,
    if(lot[4] = '0', NULL, state) AS state,
    if(lot[5] = '0', NULL, customer_tier) AS customer_tier,
    if(lot[6] = '0', NULL, payment_method) AS payment_method,
    if(lot[7] = '0', NULL, channel) AS channel,
    if(lot[8] = '0', NULL, returned) AS returned,
    if(lot[9] = '0', NULL, product_category) AS product_category,
    if(lot[10] = '0', NULL, age) AS age,
    if(lot[11] = '0', NULL, quantity) AS quantity,
    if(lot[12] = '0', NULL, unit_price) AS unit_price,
    if(lot[13] = '0', NULL, discount_pct) AS discount_pct,
    if(lot[14] = '0', NULL, rating) AS rating
)
FROM (SELECT *, md5(seq::VARCHAR) AS lot FROM known_orders)
