-- uses: latest_orders
SELECT * REPLACE (unit_price::DOUBLE AS unit_price, total_amount::DOUBLE AS total_amount)
FROM latest_orders
