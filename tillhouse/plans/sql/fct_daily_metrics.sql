-- uses: daily_metrics_by_scope
SELECT * EXCLUDE (scope) FROM daily_metrics_by_scope WHERE scope = 'all'
