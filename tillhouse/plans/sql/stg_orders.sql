-- uses: staged_orders
SELECT * EXCLUDE (load_date)
         REPLACE (unit_price::DOUBLE AS unit_price, total_amount::DOUBLE AS total_amount)
FROM staged_orders
