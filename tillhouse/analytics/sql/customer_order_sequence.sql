-- uses: latest_orders
SELECT order_id, customer_id, order_timestamp, row_number() OVER in_order AS order_number,
       (order_date - lag(order_date) OVER in_order)::INTEGER AS days_since_previous,
       (sum(coalesce(total_amount, 0)) OVER in_order)::DOUBLE AS lifetime_gmv
FROM latest_orders
WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL
WINDOW in_order AS (PARTITION BY customer_id ORDER BY order_timestamp, order_id)
