-- The well-formed export lines in the shape of raw records, their place in the files being seq.
-- uses: read_order_exports
SELECT [file_id, line_no] AS seq, NULL AS received_at, * EXCLUDE (file_id, line_no, malformed)
FROM read_order_exports
WHERE NOT malformed
