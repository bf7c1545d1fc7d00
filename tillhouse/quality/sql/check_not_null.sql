-- uses: stg_orders, stg_customers, stg_clickstream
-- uses: dim_customers, dim_products, fact_orders, fct_daily_metrics
SELECT model, unnest(list_filter(missing, lambda name: name IS NOT NULL)) AS column_name, row_id
FROM (
    SELECT model, order_id AS row_id,
           [if(order_id IS NULL, 'order_id', NULL), if(customer_id IS NULL, 'customer_id', NULL),
            if(total_amount IS NULL, 'total_amount', NULL)] AS missing
    FROM (
        SELECT 'stg_orders' AS model, * FROM stg_orders
        UNION ALL BY NAME
        SELECT 'fact_orders' AS model, * FROM fact_orders
    )
    UNION ALL
    SELECT 'stg_customers', customer_id,
           [if(customer_id IS NULL, 'customer_id', NULL), if(email IS NULL, 'email', NULL)]
    FROM stg_customers
    UNION ALL
    SELECT 'stg_clickstream', event_id,
           [if(event_id IS NULL, 'event_id', NULL), if(session_id IS NULL, 'session_id', NULL)]
    FROM stg_clickstream
    UNION ALL
    SELECT 'dim_customers', customer_sk,
           [if(customer_sk IS NULL, 'customer_sk', NULL),
            if(customer_id IS NULL, 'customer_id', NULL), if(is_current IS NULL, 'is_current', NULL)]
    FROM dim_customers
    UNION ALL
    SELECT 'dim_products', product_id,
           [if(product_id IS NULL, 'product_id', NULL),
            if(product_category IS NULL, 'product_category', NULL)]
    FROM dim_products
    UNION ALL
    SELECT 'fct_daily_metrics', order_date::VARCHAR,
           [if(order_date IS NULL, 'order_date', NULL), if(daily_gmv IS NULL, 'daily_gmv', NULL),
            if(rolling_7d_gmv IS NULL, 'rolling_7d_gmv', NULL)]
    FROM fct_daily_metrics
)
