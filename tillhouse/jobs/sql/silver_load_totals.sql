-- What silver holds per load and row date. Over tables of scanned file rows, this is what a load
-- of those files reports.
-- uses: silver_rows
SELECT dataset, load_date, row_time::DATE AS row_date, count(*) AS row_count,
       count(DISTINCT customer_id) AS customers, count(*) FILTER (flag) AS flagged,
       sum(amount) AS amount
FROM silver_rows
GROUP BY dataset, load_date, row_date
