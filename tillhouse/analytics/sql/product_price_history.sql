-- uses: latest_orders
WITH daily AS (
    SELECT product_id, order_date, unit_price
    FROM latest_orders
    WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND unit_price IS NOT NULL
    GROUP BY product_id, order_date, unit_price
    QUALIFY row_number() OVER (
        PARTITION BY product_id, order_date ORDER BY count(*) DESC, unit_price
    ) = 1
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date)
            - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY order_date) AS run
    FROM daily
), periods AS (
    SELECT product_id, unit_price, min(order_date)::TIMESTAMP AS valid_from, count(*) AS days_sold,
           lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS successor
    FROM runs
    GROUP BY product_id, unit_price, run
)
SELECT product_id, unit_price::DOUBLE AS unit_price, valid_from,
       coalesce(successor::VARCHAR, '9999-12-31 23:59:59') AS valid_to,
       successor IS NULL AS is_current, days_sold
FROM periods
