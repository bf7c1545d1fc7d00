-- uses: fct_daily_metrics
SELECT order_date, daily_gmv FROM fct_daily_metrics
