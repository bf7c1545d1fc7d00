-- The rows of the three silver tables in one shape.
-- uses: silver_orders, silver_clickstream, silver_customers
SELECT 'orders' AS dataset, load_date, order_id AS id, customer_id, order_timestamp AS row_time,
       is_high_value_order AS flag, total_amount AS amount
FROM silver_orders
UNION ALL
SELECT 'clickstream', load_date, event_id, customer_id, event_timestamp,
       page_type = 'conversion', NULL
FROM silver_clickstream
UNION ALL
SELECT 'customers', load_date, customer_id, customer_id, updated_at, email IS NULL, NULL
FROM silver_customers
