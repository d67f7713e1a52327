-- Each record line of the exports with a map from header to text, which is null if it is malformed.
-- uses: missing_tokens, export_cells
WITH named AS (
    SELECT file_id, r.line_no, unnest(h.cells) AS name, unnest(r.cells) AS text,
        generate_subscripts(h.cells, 1) AS place
    FROM export_cells AS r JOIN export_cells AS h USING (file_id)
    WHERE h.is_header AND h.sound AND r.sound AND len(r.cells) <= len(h.cells)
)
SELECT file_id, line_no, f
FROM export_cells LEFT JOIN (
    SELECT file_id, line_no,
        map_from_entries(list((name, if(text IN (FROM missing_tokens), NULL, text)))) AS f
    FROM (FROM named QUALIFY place = min(place) OVER (PARTITION BY file_id, name))
    GROUP BY file_id, line_no
) USING (file_id, line_no)
WHERE NOT is_header
