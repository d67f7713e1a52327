-- uses: filled_values, fill_methods
SELECT *
FROM filled_values
JOIN (SELECT seq, COLUMNS(* EXCLUDE (seq, kept)) AS "\0_source" FROM fill_methods) USING (seq)
