-- CSV cannot tell empty text from null.
SELECT load_date, nullif(order_id, '') AS order_id, nullif(customer_id, '') AS customer_id,
       nullif(product_id, '') AS product_id, quantity, unit_price, total_amount,
       nullif(status, '') AS status, nullif(order_timestamp, '') AS order_timestamp
FROM raw_orders
