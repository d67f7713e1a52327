-- uses: iqr_outliers, monthly_revenue, category_revenue, city_revenue, payment_mix
-- uses: tier_order_value, category_rating, channel_return_rate
SELECT
    count(*) AS row_count,
    count(DISTINCT customer_id) AS customer_count,
    coalesce(sum(amount), 0)::DOUBLE AS total_revenue,
    round_even(avg(cents), 0) / 100 AS average_order_value,
    round_even(median(cents) / 100 * 100, 0) / 100 AS median_order_value,
    (SELECT product_category FROM category_revenue WHERE position = 1) AS top_category_by_revenue,
    (SELECT city FROM city_revenue WHERE position = 1) AS top_city_by_revenue,
    (SELECT payment_method FROM payment_mix WHERE position = 1) AS most_used_payment_method,
    (SELECT first(order_month ORDER BY revenue DESC, position) FROM monthly_revenue)
        AS best_sales_month,
    (SELECT customer_tier FROM tier_order_value WHERE position = 1)
        AS highest_average_order_value_tier,
    (SELECT product_category FROM category_rating WHERE position = 1) AS highest_rated_category,
    (SELECT channel FROM channel_return_rate WHERE position = 1) AS highest_return_rate_channel,
    round_even(nullif(corr(discount_pct, net_amount), 'NaN'::DOUBLE) * 100, 0) / 100
        AS discount_to_revenue_correlation,
    (SELECT count(*) FROM iqr_outliers) AS outlier_orders,
    (
        SELECT coalesce(list({label: product_category, revenue: revenue} ORDER BY position), [])
        FROM category_revenue WHERE position <= 5
    ) AS top_categories,
    (
        SELECT coalesce(list({label: city, revenue: revenue} ORDER BY position), [])
        FROM city_revenue WHERE position <= 5
    ) AS top_cities
FROM priced_orders
