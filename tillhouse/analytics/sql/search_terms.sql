-- uses: numbered_session_views
SELECT term, count(*) AS searches, count(*) FILTER (next_type = 'product_view') AS product_clicks,
       count(*) FILTER (next_type IS NULL) AS exits, product_clicks / searches AS click_rate
FROM (
    SELECT replace(regexp_extract(url, '^/search\?(?:[^#]*?&)??q=([^&#]*)', 1), '+', ' ') AS words,
           lower(trim(coalesce(try(url_decode(words)), words), ' ')) AS term,
           lead(page_type) OVER (PARTITION BY session_id ORDER BY place) AS next_type
    FROM numbered_session_views
)
WHERE term <> ''
GROUP BY term
