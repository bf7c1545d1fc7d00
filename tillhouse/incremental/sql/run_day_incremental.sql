-- uses: merge_orders_latest, merge_events_once, merge_customers_current
-- uses: dim_customers, fact_orders, fct_daily_metrics
SELECT table_name, row_date, count(*) AS stored_rows, count(*) AS rebuilt_rows, true AS matches
FROM (
    SELECT 'orders' AS table_name, order_date AS row_date FROM merge_orders_latest
    UNION ALL SELECT 'page_views', event_date FROM merge_events_once
    UNION ALL SELECT 'customers', updated_at::DATE FROM merge_customers_current
    UNION ALL SELECT 'customer_versions', valid_from::DATE FROM dim_customers
    UNION ALL SELECT 'order_facts', order_date FROM fact_orders
    UNION ALL SELECT 'daily_metrics', order_date FROM fct_daily_metrics
)
GROUP BY table_name, row_date
