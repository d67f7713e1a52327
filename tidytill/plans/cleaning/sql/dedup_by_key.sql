-- uses: dedup_rows
SELECT
    seq, (sum(copies) OVER same_id)::BIGINT AS copies, count(*) OVER same_id AS versions,
    * EXCLUDE (seq, copies)
FROM dedup_rows
WINDOW same_id AS (PARTITION BY order_id)
QUALIFY seq = min(seq) OVER same_id
