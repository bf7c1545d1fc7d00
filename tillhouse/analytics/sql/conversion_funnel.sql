-- uses: numbered_session_views, session_summary
SELECT started_at::DATE AS session_date, referral_source, count(*) AS sessions,
       count(*) FILTER (path LIKE '%product_view%') AS reached_product,
       count(*) FILTER (path LIKE '%product_view%cart%') AS reached_cart,
       count(*) FILTER (path LIKE '%product_view%cart%conversion%') AS reached_checkout,
       reached_checkout / sessions AS conversion_rate
FROM session_summary
JOIN (
    SELECT session_id, string_agg(page_type, ' ' ORDER BY place) AS path
    FROM numbered_session_views
    GROUP BY session_id
) USING (session_id)
GROUP BY session_date, referral_source
