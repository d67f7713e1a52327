-- levenshtein() counts bytes, so characters beyond ASCII are first replaced by a single byte.
-- uses: order_cells
WITH unlisted AS (
    SELECT field_name, lower_case AS spelling, count(*) AS row_count
    FROM order_cells
    WHERE tidy != '' AND label IS NULL AND field_name IN (
        'gender', 'city', 'state', 'customer_tier', 'product_category', 'payment_method',
        'channel', 'returned'
    )
    GROUP BY ALL
),
nearest AS (
    SELECT u.*, label,
        levenshtein(regexp_replace(u.spelling, '[^\x00-\x7f]', '?', 'g'), a.spelling) AS edits,
        edits <= 2 AND edits < length(u.spelling) / 2 AS is_close
    FROM unlisted AS u LEFT JOIN label_aliases AS a USING (field_name)
    QUALIFY row_number() OVER (PARTITION BY field_name, u.spelling ORDER BY edits, a.spelling) = 1
)
SELECT
    field_name, spelling, row_count, if(is_close, label, NULL) AS suggested_label,
    if(is_close, edits, NULL)::INTEGER AS distance
FROM nearest
