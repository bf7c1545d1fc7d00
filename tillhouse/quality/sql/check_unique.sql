-- uses: stg_orders, stg_clickstream, dim_customers, dim_products, fact_orders, fct_daily_metrics
SELECT model, column_name, key_value, count(*) AS occurrences
FROM (
    SELECT 'stg_orders' AS model, 'order_id' AS column_name, order_id AS key_value FROM stg_orders
    UNION ALL SELECT 'stg_clickstream', 'event_id', event_id FROM stg_clickstream
    UNION ALL SELECT 'dim_customers', 'customer_sk', customer_sk FROM dim_customers
    UNION ALL SELECT 'dim_products', 'product_id', product_id FROM dim_products
    UNION ALL SELECT 'fact_orders', 'order_id', order_id FROM fact_orders
    UNION ALL SELECT 'fct_daily_metrics', 'order_date', order_date::VARCHAR FROM fct_daily_metrics
)
GROUP BY ALL
HAVING count(key_value) > 1
