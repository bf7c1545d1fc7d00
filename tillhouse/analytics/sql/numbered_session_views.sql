-- Each page view with its place in its session.
-- uses: merge_events_once
SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY event_timestamp, event_id) AS place
FROM merge_events_once
WHERE session_id IS NOT NULL AND event_timestamp IS NOT NULL
