-- uses: orders_with_version
SELECT order_id, customer_id, order_timestamp, customer_tier, city FROM orders_with_version
