-- uses: valid_orders
SELECT valid_orders.*, name AS product_name, category AS product_category, base_price
FROM valid_orders LEFT JOIN raw_products USING (product_id)
