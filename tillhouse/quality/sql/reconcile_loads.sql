-- uses: surviving_orders, valid_orders, silver_rows
WITH stages AS (
    SELECT 'orders' AS dataset, load_date, 'raw' AS stage, NULL::DATE AS day FROM raw_orders
    UNION ALL SELECT 'clickstream', load_date, 'raw', NULL FROM raw_clickstream
    UNION ALL SELECT 'customers', load_date, 'raw', NULL FROM raw_customers
    UNION ALL SELECT 'orders', load_date, 'survived', NULL FROM surviving_orders
    UNION ALL SELECT 'orders', load_date, 'kept', NULL FROM valid_orders
    UNION ALL SELECT dataset, load_date, 'survived', NULL FROM silver_rows WHERE dataset <> 'orders'
    UNION ALL SELECT dataset, load_date, 'kept', NULL FROM silver_rows
              WHERE dataset <> 'orders' AND id IS NOT NULL
    UNION ALL SELECT dataset, load_date, 'staged', row_time::DATE FROM silver_rows
              WHERE id IS NOT NULL
)
SELECT dataset, load_date,
       count(*) FILTER (stage = 'raw') AS raw_rows,
       raw_rows - count(*) FILTER (stage = 'survived') AS duplicate_rows,
       count(*) FILTER (stage = 'survived') - count(*) FILTER (stage = 'kept') AS rejected_rows,
       count(*) FILTER (stage = 'staged') - count(*) FILTER (stage = 'kept') AS added_rows,
       count(*) FILTER (stage = 'staged') AS staged_rows,
       count(*) FILTER (stage = 'staged' AND day IS NULL) AS undated_rows,
       count(*) FILTER (day < load_date) AS late_rows,
       coalesce(max(load_date - day) FILTER (day < load_date), 0)::INTEGER AS max_days_late
FROM stages
GROUP BY dataset, load_date
