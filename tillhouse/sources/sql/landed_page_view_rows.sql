SELECT load_date, event_id, session_id, customer_id, url, device, referral_source, event_timestamp
FROM raw_clickstream
