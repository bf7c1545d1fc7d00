-- uses: stg_orders
SELECT product_id, product_name, product_category, unit_price AS current_unit_price
FROM stg_orders
GROUP BY ALL
