-- uses: stg_orders, stg_customers, stg_clickstream
SELECT 'stg_orders' AS model, order_date AS row_date, count(*) AS row_count,
       count(DISTINCT order_id) AS distinct_keys, round(sum(total_amount), 2) AS amount
FROM stg_orders GROUP BY ALL
UNION ALL
SELECT 'stg_customers', updated_at::DATE, count(*), count(DISTINCT customer_id), NULL
FROM stg_customers GROUP BY ALL
UNION ALL
SELECT 'stg_clickstream', event_date, count(*), count(DISTINCT event_id), NULL
FROM stg_clickstream GROUP BY ALL
