-- uses: buyer_days
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM (
    SELECT *, date_trunc('month', first_date)::DATE AS cohort_month,
           count(DISTINCT customer_id) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM buyer_days
)
GROUP BY cohort_month, months_since, cohort_size
