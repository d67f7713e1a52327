WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all(lower(text), '[^ \t-\r]+') AS words FROM documents),
shingles AS (
    SELECT DISTINCT
        doc_id,
        unnest([
            array_to_string(words[n:n + 4], ' ')
            FOR n IN generate_series(1, greatest(len(words) - 4, 1))
        ]) AS shingle
    FROM texts
    WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS member FROM documents
    UNION
    SELECT links.other, reached.member FROM reached JOIN links USING (doc_id)
)
SELECT
    doc_id,
    min(member) AS class_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reached.doc_id) AS n_links
FROM reached
GROUP BY doc_id
