-- uses: latest_orders
SELECT order_date, count(*) AS total_orders, count(DISTINCT customer_id) AS active_customers,
       coalesce(sum(total_amount), 0)::DOUBLE AS daily_gmv,
       coalesce(sum(total_amount) FILTER (status = 'COMPLETED'), 0)::DOUBLE AS completed_revenue
FROM latest_orders
GROUP BY order_date
