-- uses: merge_events_once
WITH marked AS (
    SELECT event_id, customer_id, event_timestamp,
           event_timestamp > INTERVAL 30 MINUTE + lag(event_timestamp) OVER (
               PARTITION BY customer_id ORDER BY event_timestamp, event_id) AS after_pause
    FROM merge_events_once
    WHERE customer_id IS NOT NULL AND event_timestamp IS NOT NULL
), numbered AS (
    SELECT * EXCLUDE (after_pause),
           1 + count(*) FILTER (after_pause) OVER (
               PARTITION BY customer_id ORDER BY event_timestamp, event_id) AS visit_number
    FROM marked
)
SELECT *, min(event_timestamp) OVER visit AS visit_start, row_number() OVER visit AS position
FROM numbered
WINDOW visit AS (PARTITION BY customer_id, visit_number ORDER BY event_timestamp, event_id)
