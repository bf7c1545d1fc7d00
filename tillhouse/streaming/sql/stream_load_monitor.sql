-- uses: row_arrivals
SELECT dataset, load_date, count(*) AS row_count,
       count(*) FILTER (days_late IS NULL) AS undated_rows,
       count(*) FILTER (days_late > 0) AS late_rows,
       coalesce(max(days_late), 0) AS max_days_late
FROM row_arrivals
GROUP BY dataset, load_date
