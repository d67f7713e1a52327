-- Raw records as written, with null in place of missing values.
-- uses: missing_tokens
SELECT
    seq,
    received_at,
    CASE
        WHEN COLUMNS(* EXCLUDE (seq, received_at)) NOT IN (FROM missing_tokens)
        THEN COLUMNS(* EXCLUDE (seq, received_at))
    END
FROM raw_orders
