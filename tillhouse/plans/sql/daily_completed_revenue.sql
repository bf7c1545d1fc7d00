-- uses: fct_daily_metrics
SELECT order_date, completed_revenue FROM fct_daily_metrics
