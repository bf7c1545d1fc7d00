-- What the archives must give back for each page.
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
), records AS (
    SELECT *, CASE WHEN payload_bytes >= 1000 AND page_id IS DISTINCT FROM latest
                   THEN latest END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM records
