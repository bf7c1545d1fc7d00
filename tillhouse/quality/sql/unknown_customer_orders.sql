-- uses: orders_with_version
SELECT order_date,
       CASE WHEN customer_id IS NULL THEN 'guest'
            WHEN customer_id NOT IN (SELECT customer_id FROM customer_versions) THEN 'never_listed'
            WHEN order_timestamp IS NULL THEN 'undated_order'
            ELSE 'outside_history' END AS reason,
       count(*) AS order_rows, count(DISTINCT customer_id) AS customers,
       ifnull(sum(total_amount), 0)::DOUBLE AS gmv
FROM orders_with_version
WHERE customer_sk IS NULL
GROUP BY 1, 2
