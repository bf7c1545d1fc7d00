-- Each date on which a customer ordered, with the first such date.
-- uses: staged_orders
SELECT DISTINCT customer_id, order_date, min(order_date) OVER (PARTITION BY customer_id) AS first_date
FROM staged_orders
WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
