-- uses: check_unique, check_not_null, check_accepted_values, check_positive_amounts
WITH suite AS (
    SELECT model, unnest(columns) AS column_name, check_name
    FROM (VALUES
        ('stg_orders', 'unique', ['order_id']),
        ('stg_orders', 'not_null', ['order_id', 'customer_id', 'total_amount']),
        ('stg_orders', 'accepted_values', ['status']),
        ('stg_customers', 'not_null', ['customer_id', 'email']),
        ('stg_clickstream', 'unique', ['event_id']),
        ('stg_clickstream', 'not_null', ['event_id', 'session_id']),
        ('dim_customers', 'unique', ['customer_sk']),
        ('dim_customers', 'not_null', ['customer_sk', 'customer_id', 'is_current']),
        ('dim_products', 'unique', ['product_id']),
        ('dim_products', 'not_null', ['product_id', 'product_category']),
        ('fact_orders', 'unique', ['order_id']),
        ('fact_orders', 'not_null', ['order_id', 'customer_id', 'total_amount']),
        ('fact_orders', 'positive_amount', ['total_amount']),
        ('fct_daily_metrics', 'unique', ['order_date']),
        ('fct_daily_metrics', 'not_null', ['order_date', 'daily_gmv', 'rolling_7d_gmv'])
    ) AS listed (model, check_name, columns)
), violations AS (
    SELECT model, column_name, 'unique' AS check_name FROM check_unique
    UNION ALL SELECT model, column_name, 'not_null' FROM check_not_null
    UNION ALL SELECT 'stg_orders', 'status', 'accepted_values' FROM check_accepted_values
    UNION ALL SELECT 'fact_orders', 'total_amount', 'positive_amount' FROM check_positive_amounts
)
SELECT suite.*, count(violations.model) AS failures, count(violations.model) = 0 AS passed
FROM suite LEFT JOIN violations USING (model, column_name, check_name)
GROUP BY ALL
