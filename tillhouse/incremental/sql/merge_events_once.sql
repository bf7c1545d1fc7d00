-- uses: silver_clickstream
SELECT DISTINCT ON (event_id) * FROM silver_clickstream WHERE event_id IS NOT NULL ORDER BY load_date
