-- uses: dim_customers, dim_products, fact_orders, fct_daily_metrics
SELECT 'fact_orders' AS model, order_date AS row_date, count(*) AS row_count,
       count(DISTINCT order_id) AS distinct_keys, round(sum(total_amount), 2) AS amount
FROM fact_orders GROUP BY ALL
UNION ALL
SELECT 'dim_customers', valid_from::DATE, count(*), count(DISTINCT customer_sk), NULL
FROM dim_customers GROUP BY ALL
UNION ALL
SELECT 'dim_products', NULL, count(*), count(DISTINCT product_sk), NULL
FROM dim_products HAVING count(*) > 0
UNION ALL
SELECT 'fct_daily_metrics', order_date, count(*), count(order_date), sum(daily_gmv)
FROM fct_daily_metrics GROUP BY ALL
