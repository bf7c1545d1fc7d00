-- uses: stg_orders, stg_customers, stg_clickstream
-- uses: dim_customers, dim_products, fact_orders, fct_daily_metrics
SELECT 'stg_orders' AS model, 'view' AS kind, count(*) AS row_count,
       count(DISTINCT order_id) AS distinct_keys, round(sum(total_amount), 2) AS amount
FROM stg_orders
UNION ALL
SELECT 'stg_customers', 'view', count(*), count(DISTINCT customer_id), NULL FROM stg_customers
UNION ALL
SELECT 'stg_clickstream', 'view', count(*), count(DISTINCT event_id), NULL FROM stg_clickstream
UNION ALL
SELECT 'dim_customers', 'table', count(*), count(DISTINCT customer_sk), NULL FROM dim_customers
UNION ALL
SELECT 'dim_products', 'table', count(*), count(DISTINCT product_sk), NULL FROM dim_products
UNION ALL
SELECT 'fact_orders', 'table', count(*), count(DISTINCT order_id), round(sum(total_amount), 2)
FROM fact_orders
UNION ALL
SELECT 'fct_daily_metrics', 'table', count(*), count(DISTINCT order_date), round(sum(daily_gmv), 2)
FROM fct_daily_metrics
