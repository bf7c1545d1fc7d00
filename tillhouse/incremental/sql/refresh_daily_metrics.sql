-- uses: daily_metrics_by_scope, fct_daily_metrics
SELECT refreshed.*,
       CASE WHEN stored.total_orders IS NULL THEN 'inserted'
            WHEN stored IS DISTINCT FROM refreshed THEN 'restated'
            ELSE 'unchanged' END AS change,
       stored.daily_gmv AS stored_gmv
FROM fct_daily_metrics AS refreshed
LEFT JOIN (SELECT * EXCLUDE (scope) FROM daily_metrics_by_scope WHERE scope = 'past') AS stored
       ON stored.order_date IS NOT DISTINCT FROM refreshed.order_date
