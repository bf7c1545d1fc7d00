-- uses: staged_orders
SELECT order_id, order_date, quantity, unit_price::DOUBLE AS unit_price,
       total_amount::DOUBLE AS total_amount, expected::DOUBLE AS expected_amount, reason
FROM (
    SELECT *, quantity * unit_price::DECIMAL(20, 2) AS expected,
           CASE WHEN quantity IS NULL OR unit_price IS NULL OR total_amount IS NULL
                    THEN 'missing_value'
                WHEN quantity < 1 THEN 'bad_quantity'
                WHEN total_amount <> expected THEN 'mismatch' END AS reason
    FROM staged_orders
)
WHERE reason IS NOT NULL
