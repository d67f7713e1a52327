-- uses: category_revenue, monthly_revenue, payment_mix, histogram_round_width
SELECT
    'order_values' AS panel, bin + 1 AS position, NULL AS label, bin_low, bin_high,
    order_count::DOUBLE AS value
FROM histogram_round_width
UNION ALL
SELECT 'category_revenue', position, product_category, NULL, NULL, revenue FROM category_revenue
UNION ALL
SELECT 'monthly_revenue', position, order_month, NULL, NULL, revenue FROM monthly_revenue
UNION ALL
SELECT 'payment_counts', position, payment_method, NULL, NULL, order_count FROM payment_mix
