-- uses: valid_orders
WITH sent AS (
    SELECT order_id, load_date, upper(trim(status, ' ')) AS status,
           try_cast(total_amount::VARCHAR AS DECIMAL(10, 2)) AS total_amount
    FROM valid_orders
), entered AS (
    SELECT * FROM sent
    WINDOW by_load AS (PARTITION BY order_id ORDER BY load_date)
    QUALIFY row_number() OVER by_load = 1 OR status IS DISTINCT FROM lag(status) OVER by_load
)
SELECT earlier.status AS from_status, later.status AS to_status, count(*) AS changes,
       coalesce(sum(later.total_amount), 0)::DOUBLE AS gmv,
       avg(later.load_date - earlier.load_date) AS mean_days_in_status
FROM entered AS later
ASOF JOIN entered AS earlier
       ON later.order_id = earlier.order_id AND later.load_date > earlier.load_date
GROUP BY from_status, to_status
