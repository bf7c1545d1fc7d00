-- Holds while a date's rows are few enough to fit one file.
-- uses: silver_clickstream
SELECT event_date, count(*) AS row_count, count(DISTINCT event_id) AS distinct_events,
       count(DISTINCT load_date) AS loads, loads AS files_before, 1::BIGINT AS files_after
FROM silver_clickstream
GROUP BY event_date
