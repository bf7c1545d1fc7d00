-- uses: stg_orders
SELECT order_id, total_amount FROM stg_orders WHERE coalesce(total_amount, 0) <= 0
