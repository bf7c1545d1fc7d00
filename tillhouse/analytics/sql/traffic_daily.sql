-- uses: stg_clickstream
SELECT event_date, device_type, referral_source, count(*) AS page_views,
       count(*) - count(customer_id) AS anonymous_views,
       count(*) FILTER (page_type = 'product_view') AS product_views,
       count(*) FILTER (page_type = 'cart') AS cart_views,
       count(*) FILTER (page_type = 'conversion') AS conversion_views,
       count(DISTINCT session_id) AS sessions, count(DISTINCT customer_id) AS customers
FROM stg_clickstream
GROUP BY ALL
