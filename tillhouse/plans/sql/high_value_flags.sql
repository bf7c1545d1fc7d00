-- uses: valid_orders
SELECT load_date, order_id, total_amount, total_amount >= 100 AS is_high_value_order
FROM valid_orders
