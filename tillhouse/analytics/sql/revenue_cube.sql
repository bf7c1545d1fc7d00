-- uses: orders_with_version
SELECT grouping(order_month, product_category, customer_tier)::INTEGER AS rolled_up,
       order_month, product_category, customer_tier,
       count(DISTINCT order_id) AS total_orders, count(DISTINCT customer_id) AS customers,
       coalesce(sum(total_amount), 0)::DOUBLE AS gmv,
       coalesce(sum(total_amount) FILTER (status = 'COMPLETED'), 0)::DOUBLE AS completed_revenue,
       coalesce(sum(total_amount) FILTER (status = 'REFUNDED'), 0)::DOUBLE AS refunded_amount
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM orders_with_version)
GROUP BY CUBE (order_month, product_category, customer_tier)
HAVING count(*) > 0
