-- Each order in its latest state, with exact money.
-- uses: valid_orders
SELECT order_id, customer_id, product_id, quantity,
       try_cast(unit_price::VARCHAR AS DECIMAL(10, 2)) AS unit_price,
       try_cast(total_amount::VARCHAR AS DECIMAL(10, 2)) AS total_amount,
       upper(trim(status, ' ')) AS status, order_timestamp, order_date,
       min(load_date) OVER (PARTITION BY order_id) AS first_load_date,
       max(load_date) OVER (PARTITION BY order_id) AS last_load_date
FROM valid_orders
QUALIFY load_date = last_load_date
