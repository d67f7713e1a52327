-- One row per record and field, with every way of reading its text.
-- uses: written_orders
WITH tidied AS (
    SELECT
        *,
        trim(regexp_replace(text, '[\s\p{Z}\x0b\x1c-\x1f\x85]+', ' ', 'g'), ' ') AS tidy,
        -- Unicode default lower case; lower() alone misses the dotted I and the final sigma.
        lower(regexp_replace(replace(tidy, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g'))
            AS lower_case
    FROM written_orders
    UNPIVOT INCLUDE NULLS (text FOR field_name IN (COLUMNS(* EXCLUDE (seq, received_at))))
),
layouts (preference, layout, shape) AS (
    VALUES
        (1, 'yyyy-M-d', '\d{4}-\d\d?-\d\d?'),
        (2, 'yyyy/M/d', '\d{4}/\d\d?/\d\d?'),
        (3, 'd/M/yyyy', '\d\d?/\d\d?/\d{4}'),
        (4, 'd-M-yyyy', '\d\d?-\d\d?-\d{4}'),
        (5, 'd.M.yyyy', '\d\d?\.\d\d?\.\d{4}'),
        (6, 'M/d/yyyy', '\d\d?/\d\d?/\d{4}'),
        (7, 'M-d-yyyy', '\d\d?-\d\d?-\d{4}'),
        (8, 'd MMM yyyy', '\d\d? [A-Za-z]{3} \d{4}'),
        (9, 'd-MMM-yyyy', '\d\d?-[A-Za-z]{3}-\d{4}'),
        (10, 'd MMMM yyyy', '\d\d? [A-Za-z]+ \d{4}'),
        (11, 'MMM d, yyyy', '[A-Za-z]{3} \d\d?, \d{4}'),
        (12, 'MMMM d, yyyy', '[A-Za-z]+ \d\d?, \d{4}'),
        (13, 'yyyy-M-d H:mm:ss', '\d{4}-\d\d?-\d\d? \d\d?:\d\d:\d\d'),
        (14, 'yyyy-M-d''T''H:mm:ss', '\d{4}-\d\d?-\d\d?[Tt]\d\d?:\d\d:\d\d')
),
attempts AS (
    SELECT tidy, unnest(range(1, 15)) AS preference, unnest([
        try_strptime(tidy, '%Y-%m-%d'), try_strptime(tidy, '%Y/%m/%d'),
        try_strptime(tidy, '%d/%m/%Y'), try_strptime(tidy, '%d-%m-%Y'),
        try_strptime(tidy, '%d.%m.%Y'), try_strptime(tidy, '%m/%d/%Y'),
        try_strptime(tidy, '%m-%d-%Y'), try_strptime(tidy, '%d %b %Y'),
        try_strptime(tidy, '%d-%b-%Y'), try_strptime(tidy, '%d %B %Y'),
        try_strptime(tidy, '%b %d, %Y'), try_strptime(tidy, '%B %d, %Y'),
        try_strptime(tidy, '%Y-%m-%d %H:%M:%S'), try_strptime(upper(tidy), '%Y-%m-%dT%H:%M:%S')
    ]) AS moment
    FROM (SELECT DISTINCT tidy FROM tidied WHERE field_name LIKE '%_date')
),
dates AS (
    SELECT tidy, arg_min(layout, preference) AS layout, arg_min(moment, preference) AS moment
    FROM attempts JOIN layouts USING (preference)
    WHERE year(moment) BETWEEN 1678 AND 2261 AND regexp_full_match(tidy, shape)
    GROUP BY tidy
),
ranges (field_name, low, high) AS (
    VALUES ('age', 18, 70), ('quantity', 1, 10), ('unit_price', 100, 15000),
        ('discount_pct', 0, 40), ('rating', 1, 5)
)
SELECT
    seq, received_at, tidied.field_name, text, tidy, lower_case, label, layout, moment, low, high,
    try_cast(regexp_extract(replace(text, ',', ''), '-?[0-9]+(\.[0-9]+)?') AS DOUBLE) AS number,
    CASE
        WHEN suffix(tidied.field_name, '_id') THEN text
        WHEN suffix(tidied.field_name, '_name') THEN tidy
        WHEN suffix(tidied.field_name, '_date') THEN moment::VARCHAR
        WHEN low IS NOT NULL THEN if(number BETWEEN low AND high, abs(number)::VARCHAR, NULL)
        WHEN tidied.field_name != 'returned' OR label IN ('0', '1') THEN label
    END AS parsed
FROM tidied
LEFT JOIN ranges USING (field_name)
LEFT JOIN dates USING (tidy)
LEFT JOIN label_aliases AS a ON a.field_name = tidied.field_name AND a.spelling = lower_case
