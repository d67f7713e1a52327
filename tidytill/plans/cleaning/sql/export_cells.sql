-- The unquoted cells of each non-empty line of the exports, and whether its quoting is sound.
WITH content AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header
    FROM export_lines
    WHERE line != ''
)
SELECT
    file_id, line_no, is_header,
    if(is_header AND prefix(line, chr(65279)), line[2:], line) || ',' AS closed,
    regexp_full_match(closed, '(("([^"]|"")*"|[^",]*),)*') AS sound,
    [
        if(prefix(cell, '"'), replace(cell[2:-2], '""', '"'), cell)
        FOR cell IN regexp_extract_all(closed, '("([^"]|"")*"|[^",]*),', 1)
    ] AS cells
FROM content
