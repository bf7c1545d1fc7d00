-- uses: clickstream_objects
SELECT load_date,
       fields ->> 'event_id' AS event_id,
       fields ->> 'session_id' AS session_id,
       fields ->> 'customer_id' AS customer_id,
       fields ->> 'url' AS url,
       fields ->> 'device' AS device,
       fields ->> 'referral_source' AS referral_source,
       fields ->> 'event_timestamp' AS event_timestamp
FROM clickstream_objects
