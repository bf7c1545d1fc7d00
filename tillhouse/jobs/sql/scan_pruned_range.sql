-- uses: silver_clickstream
SELECT * FROM silver_clickstream
WHERE (SELECT max(load_date) FROM raw_clickstream) - event_date BETWEEN 7 AND 13
