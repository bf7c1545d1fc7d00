-- uses: staged_orders
SELECT order_month, product_category,
       (row_number() OVER (shelf ORDER BY sold DESC, product_id))::INTEGER AS position,
       product_id, sold::DOUBLE AS gmv, units,
       sold::DOUBLE / nullif(sum(sold) OVER shelf, 0) AS gmv_share
FROM (
    SELECT date_trunc('month', order_date)::DATE AS order_month, product_category, product_id,
           sum(coalesce(total_amount, 0)) AS sold, sum(coalesce(quantity, 0))::BIGINT AS units
    FROM staged_orders
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
WINDOW shelf AS (PARTITION BY order_month, product_category)
QUALIFY position <= 10
