WITH payloads AS (
    SELECT
        page_id,
        coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY payload) AS response
    FROM pages
)
SELECT
    page_id,
    strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + (('0x' || substr(sha1(payload), n // 4 * 5 + 1, 5))::INT >> (15 - n % 4 * 5) & 31)
        ]
        FOR n IN range(32)
    ], '') AS payload_digest,
    if(page_id = response, 'response', 'revisit') AS record_type,
    nullif(response, page_id) AS refers_to
FROM payloads
