-- uses: listed_customers, orders_with_version
WITH newest AS (
    SELECT max(load_date) AS day
    FROM (SELECT load_date FROM raw_orders UNION ALL SELECT load_date FROM raw_customers)
), keyed AS (
    SELECT *, ifnull(customer_sk, md5('UNKNOWN')) AS key_now,
           (SELECT md5(ifnull(placed.customer_id || '_' || max(updated_at)::VARCHAR, 'UNKNOWN'))
            FROM listed_customers AS past
            WHERE past.customer_id[:64] = placed.customer_id AND updated_at <= order_timestamp
              AND past.load_date < (SELECT day FROM newest)) AS key_before,
           load_date = (SELECT day FROM newest) AS is_new
    FROM orders_with_version AS placed
)
SELECT order_id, customer_id, key_now AS customer_sk, product_id, md5(product_id) AS product_sk,
       quantity, unit_price::DOUBLE AS unit_price, total_amount::DOUBLE AS total_amount, status,
       is_high_value_order, order_timestamp, order_date,
       CASE WHEN is_new THEN 'inserted' WHEN key_now <> key_before THEN 'rekeyed'
            ELSE 'unchanged' END AS change,
       if(is_new, NULL, key_before) AS previous_customer_sk
FROM keyed
