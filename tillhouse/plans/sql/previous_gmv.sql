-- uses: fct_daily_metrics
SELECT order_date, prev_day_gmv FROM fct_daily_metrics
