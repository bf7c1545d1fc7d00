-- uses: timed_page_views
SELECT * FROM timed_page_views
QUALIFY row_number() OVER (
    PARTITION BY load_date, event_id
    ORDER BY event_timestamp DESC NULLS LAST, session_id, customer_id, url, device, referral_source
) = 1
