-- uses: timed_page_views
WITH marked AS (
    SELECT customer_id, event_timestamp,
           event_timestamp > INTERVAL 30 MINUTE + lag(event_timestamp) OVER (
               PARTITION BY customer_id ORDER BY event_timestamp) AS after_pause
    FROM (SELECT DISTINCT event_id, customer_id, event_timestamp FROM timed_page_views)
    WHERE event_id IS NOT NULL AND customer_id IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT customer_id, min(event_timestamp) AS started_at, max(event_timestamp) AS ended_at,
       count(*) AS page_views
FROM (
    SELECT *, count(*) FILTER (after_pause) OVER (
                  PARTITION BY customer_id ORDER BY event_timestamp) AS visit
    FROM marked
)
GROUP BY customer_id, visit
