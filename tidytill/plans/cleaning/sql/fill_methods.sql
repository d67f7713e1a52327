-- Where the value of each field came from.
-- uses: fill_steps
SELECT
    seq,
    kept,
    CASE WHEN customer_name NOTNULL THEN 'given' WHEN customer_name_1 NOTNULL THEN 'group_mode'
        END AS customer_name,
    CASE WHEN gender NOTNULL THEN 'given' WHEN gender_1 NOTNULL THEN 'group_mode'
        WHEN gender_2 NOTNULL THEN 'overall_mode' END AS gender,
    CASE WHEN city NOTNULL THEN 'given' WHEN city_2 NOTNULL THEN 'group_mode'
        WHEN city_3 NOTNULL THEN 'overall_mode' END AS city,
    CASE WHEN state NOTNULL THEN 'given' WHEN state_1 NOTNULL THEN 'city_lookup'
        WHEN state_2 NOTNULL THEN 'group_mode'
        WHEN state_4 NOTNULL THEN 'city_lookup' END AS state,
    CASE WHEN customer_tier NOTNULL THEN 'given' WHEN customer_tier_1 NOTNULL THEN 'group_mode'
        WHEN customer_tier_2 NOTNULL THEN 'overall_mode' END AS customer_tier,
    CASE WHEN payment_method NOTNULL THEN 'given' WHEN payment_method_1 NOTNULL THEN 'group_mode'
        WHEN payment_method_2 NOTNULL THEN 'overall_mode' END AS payment_method,
    CASE WHEN channel NOTNULL THEN 'given' WHEN channel_1 NOTNULL THEN 'group_mode'
        WHEN channel_2 NOTNULL THEN 'overall_mode' END AS channel,
    CASE WHEN returned NOTNULL THEN 'given' WHEN returned_1 NOTNULL THEN 'group_mode'
        ELSE 'constant' END AS returned,
    CASE WHEN product_category NOTNULL THEN 'given'
        WHEN product_category_1 NOTNULL THEN 'group_mode' END AS product_category,
    CASE WHEN age NOTNULL THEN 'given' WHEN age_1 NOTNULL THEN 'group_median'
        WHEN age_2 NOTNULL THEN 'overall_median' END AS age,
    CASE WHEN quantity NOTNULL THEN 'given' WHEN quantity_1 NOTNULL THEN 'group_median'
        WHEN quantity_2 NOTNULL THEN 'overall_median' END AS quantity,
    CASE WHEN unit_price NOTNULL THEN 'given' WHEN unit_price_1 NOTNULL THEN 'group_median'
        WHEN unit_price_2 NOTNULL THEN 'overall_median' END AS unit_price,
    CASE WHEN discount_pct NOTNULL THEN 'given' WHEN discount_pct_1 NOTNULL THEN 'group_median'
        WHEN discount_pct_2 NOTNULL THEN 'overall_median' END AS discount_pct,
    CASE WHEN rating NOTNULL THEN 'given' WHEN rating_1 NOTNULL THEN 'group_median'
        WHEN rating_2 NOTNULL THEN 'overall_median' END AS rating
FROM fill_steps
