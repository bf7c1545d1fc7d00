-- uses: fct_daily_metrics
SELECT order_date, average_order_value FROM fct_daily_metrics
