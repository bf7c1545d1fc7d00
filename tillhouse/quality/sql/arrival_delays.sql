-- uses: row_arrivals
SELECT dataset, days_late, count(*) AS row_count, any_value(share) AS arrived_share
FROM (
    SELECT *, cume_dist() OVER (PARTITION BY dataset ORDER BY days_late) AS share
    FROM row_arrivals
    WHERE days_late IS NOT NULL
)
GROUP BY dataset, days_late
