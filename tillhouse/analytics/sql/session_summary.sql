-- uses: numbered_session_views
SELECT session_id,
       first(customer_id ORDER BY place) FILTER (customer_id IS NOT NULL) AS customer_id,
       min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at, count(*) AS page_views,
       first(url ORDER BY place) AS landing_url, last(url ORDER BY place) AS exit_url,
       first(device ORDER BY place) AS device,
       first(referral_source ORDER BY place) AS referral_source,
       bool_or(page_type = 'conversion') AS converted
FROM numbered_session_views
GROUP BY session_id
