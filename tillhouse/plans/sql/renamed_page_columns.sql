-- uses: stg_clickstream
SELECT event_id, page_url, device_type FROM stg_clickstream
