-- uses: fct_daily_metrics
SELECT order_date, high_value_orders_count FROM fct_daily_metrics
