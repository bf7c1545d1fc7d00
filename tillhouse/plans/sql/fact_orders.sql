-- uses: orders_with_version
SELECT order_id, customer_id, ifnull(customer_sk, md5('UNKNOWN')) AS customer_sk,
       product_id, md5(product_id) AS product_sk, quantity,
       unit_price::DOUBLE AS unit_price, total_amount::DOUBLE AS total_amount,
       status, is_high_value_order, order_timestamp, order_date
FROM orders_with_version
