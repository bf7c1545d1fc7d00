-- uses: stg_orders, stg_clickstream, dim_customers
SELECT relation, missing_key, count(*) AS child_rows
FROM (
    SELECT 'order_customer' AS relation, customer_id AS missing_key
    FROM stg_orders ANTI JOIN dim_customers USING (customer_id)
    UNION ALL
    SELECT 'order_product', stg_orders.product_id
    FROM stg_orders ANTI JOIN raw_products ON stg_orders.product_id = raw_products.product_id[:64]
    UNION ALL
    SELECT 'event_customer', customer_id
    FROM stg_clickstream ANTI JOIN dim_customers USING (customer_id)
)
WHERE missing_key IS NOT NULL
GROUP BY ALL
