-- uses: fct_daily_metrics
SELECT order_date, total_orders, active_customers FROM fct_daily_metrics
