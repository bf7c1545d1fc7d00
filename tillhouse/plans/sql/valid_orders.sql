-- uses: surviving_orders
SELECT *, order_timestamp::DATE AS order_date
FROM surviving_orders
WHERE order_id IS NOT NULL AND total_amount > 0
