-- uses: fct_daily_metrics
SELECT order_date, cumulative_gmv FROM fct_daily_metrics
