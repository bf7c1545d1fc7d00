-- uses: numbered_session_views
SELECT from_page, to_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS share
FROM (
    SELECT regexp_extract(url, '^[^?#]*') AS from_page,
           lead(from_page) OVER (PARTITION BY session_id ORDER BY place) AS to_page
    FROM numbered_session_views
    WHERE url IS NOT NULL
)
WHERE to_page IS NOT NULL
GROUP BY from_page, to_page
