-- uses: staged_orders, silver_clickstream, listed_customers
SELECT 'orders' AS dataset, load_date, order_id AS key_value FROM staged_orders
UNION ALL
SELECT 'clickstream', load_date, event_id[:64] FROM silver_clickstream WHERE event_id IS NOT NULL
UNION ALL
SELECT 'customers', load_date, customer_id[:64] FROM listed_customers
