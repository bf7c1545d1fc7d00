-- Staged orders with exact money and their load. Rounding goes through the shortest decimal text.
-- uses: silver_orders
SELECT order_id[:64] AS order_id, customer_id[:64] AS customer_id, product_id[:64] AS product_id,
       product_name[:255] AS product_name, product_category[:100] AS product_category, quantity,
       try_cast(unit_price::VARCHAR AS DECIMAL(10, 2)) AS unit_price,
       try_cast(total_amount::VARCHAR AS DECIMAL(10, 2)) AS total_amount,
       upper(trim(status, ' ')) AS status,
       is_high_value_order, order_timestamp, order_date, load_date
FROM silver_orders
