-- uses: orders_with_product
SELECT *, total_amount >= 100 AS is_high_value_order FROM orders_with_product
