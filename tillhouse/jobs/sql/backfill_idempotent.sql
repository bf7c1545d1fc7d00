-- uses: silver_rows
SELECT dataset, load_date, row_time::DATE AS row_date, count(*) AS row_count, sum(amount) AS amount,
       (SELECT max(load_date) FROM raw_orders) - load_date BETWEEN 7 AND 36 AS reloaded
FROM silver_rows
GROUP BY dataset, load_date, row_date
