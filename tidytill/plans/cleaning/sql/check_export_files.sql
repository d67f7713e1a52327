-- uses: export_cells, order_field_names
WITH fields AS (SELECT list(field_name ORDER BY field_name) AS fields FROM order_field_names),
files AS (
    SELECT
        file_id, h.line_no AS header_no, h.sound IS TRUE AS has_header, h.cells AS names,
        min(r.line_no) FILTER (NOT r.sound OR len(r.cells) > len(h.cells)) AS bad_record,
        count(r.line_no) AS records,
        count(*) FILTER (NOT r.sound) AS misquoted,
        count(*) FILTER (r.sound AND len(r.cells) > len(h.cells)) AS longer,
        count(*) FILTER (r.sound AND len(r.cells) < len(h.cells)) AS shorter
    FROM (SELECT DISTINCT file_id FROM export_lines)
    LEFT JOIN (FROM export_cells WHERE is_header) AS h USING (file_id)
    LEFT JOIN (FROM export_cells WHERE NOT is_header) AS r USING (file_id)
    GROUP BY 1, 2, 3, 4
)
SELECT
    file_id,
    CASE
        WHEN NOT has_header THEN 'bad_header'
        WHEN bad_record NOTNULL THEN 'broken'
        WHEN NOT list_has_all(names, fields) THEN 'missing_columns'
        ELSE 'accepted'
    END AS status,
    if(has_header, bad_record, header_no) AS first_bad_line,
    records AS record_count,
    if(has_header, misquoted, NULL) AS bad_quote_records,
    if(has_header, longer, NULL) AS long_records,
    if(has_header, shorter, NULL) AS short_records,
    if(has_header, [f FOR f IN fields IF f NOT IN names], NULL) AS missing_columns,
    if(has_header, [
        names[n] FOR n IN generate_series(1, len(names))
        IF names[n] NOT IN fields OR list_position(names, names[n]) < n
    ], NULL) AS extra_columns
FROM files, fields
