-- uses: timed_page_views
SELECT window_start, page_type, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS page_views
FROM (
    SELECT page_type, time_bucket(INTERVAL 15 MINUTE, event_timestamp)
                      - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM (SELECT DISTINCT event_id, event_timestamp, page_type FROM timed_page_views)
    WHERE event_id IS NOT NULL AND event_timestamp IS NOT NULL
)
GROUP BY window_start, page_type
