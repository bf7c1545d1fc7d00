-- uses: silver_orders
SELECT order_date, count(*) AS row_count, count(DISTINCT load_date) AS loads,
       sum(total_amount) AS amount
FROM silver_orders
GROUP BY order_date
