-- The raw orders with their time read; unreadable text gives null.
SELECT * REPLACE (try_cast(order_timestamp AS TIMESTAMP) AS order_timestamp),
       order_timestamp AS time_text
FROM raw_orders
