-- uses: fct_daily_metrics
SELECT order_date, rolling_7d_gmv FROM fct_daily_metrics
