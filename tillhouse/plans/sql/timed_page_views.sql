-- The raw page views with their time read and their page classified.
SELECT load_date, event_id, session_id, customer_id, url, device, referral_source,
       try_cast(event_timestamp AS TIMESTAMP) AS event_timestamp,
       try_cast(event_timestamp AS TIMESTAMP)::DATE AS event_date,
       CASE WHEN contains(url, 'checkout') THEN 'conversion'
            WHEN contains(url, 'cart') THEN 'cart'
            WHEN contains(url, 'product') THEN 'product_view'
            ELSE 'browse' END AS page_type
FROM raw_clickstream
