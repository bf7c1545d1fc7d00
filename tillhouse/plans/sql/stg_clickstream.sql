-- uses: silver_clickstream
SELECT event_id[:64] AS event_id, session_id[:64] AS session_id, customer_id[:64] AS customer_id,
       url[:255] AS page_url, device[:50] AS device_type, referral_source[:50] AS referral_source,
       page_type, event_timestamp, event_date
FROM silver_clickstream
WHERE event_id IS NOT NULL
