-- Each raw row's load and how many days after its own date that was.
SELECT dataset, load_date, load_date - try_cast(time_text AS TIMESTAMP)::DATE AS delay,
       if(delay < 0, 0, delay)::INTEGER AS days_late
FROM (
    SELECT 'orders' AS dataset, load_date, order_timestamp AS time_text FROM raw_orders
    UNION ALL
    SELECT 'clickstream', load_date, event_timestamp FROM raw_clickstream
    UNION ALL
    SELECT 'customers', load_date, updated_at FROM raw_customers
)
