-- uses: fct_daily_metrics
SELECT order_date, dod_growth_rate_pct FROM fct_daily_metrics
