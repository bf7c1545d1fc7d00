WITH arrivals AS (
    SELECT 'orders' AS dataset, load_date FROM raw_orders
    UNION ALL SELECT 'customers', load_date FROM raw_customers
    UNION ALL SELECT 'clickstream', load_date FROM raw_clickstream
), calendar AS (
    SELECT unnest(['orders', 'customers', 'clickstream']) AS dataset, day::DATE AS load_date
    FROM (SELECT unnest(generate_series(min(load_date), max(load_date), INTERVAL 1 DAY)) AS day
          FROM arrivals)
), counts AS (
    SELECT calendar.*, count(arrivals.dataset) AS row_count
    FROM calendar LEFT JOIN arrivals USING (dataset, load_date)
    GROUP BY ALL
)
SELECT *, if(count(*) OVER week = 7, quantile_disc(row_count, 0.5) OVER week, NULL) AS baseline,
       CASE WHEN row_count = 0 THEN 'missing'
            WHEN row_count < baseline / 2 THEN 'low'
            WHEN row_count > baseline * 2 THEN 'high'
            ELSE 'ok' END AS alert
FROM counts
WINDOW week AS (PARTITION BY dataset ORDER BY load_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
