-- uses: staged_orders
SELECT order_date, product_category, count(DISTINCT order_id) AS total_orders,
       sum(coalesce(total_amount, 0))::DOUBLE AS gmv,
       (dense_rank() OVER (PARTITION BY order_date ORDER BY gmv DESC))::INTEGER AS gmv_rank
FROM staged_orders
GROUP BY order_date, product_category
