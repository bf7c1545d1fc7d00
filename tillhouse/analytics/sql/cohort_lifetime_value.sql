-- uses: latest_orders
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(order_date))::DATE AS cohort_month
    FROM latest_orders
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
), months AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since,
           count(DISTINCT customer_id) AS buyers,
           ifnull(sum(total_amount) FILTER (status = 'COMPLETED'), 0) AS paid
    FROM latest_orders JOIN cohorts USING (customer_id)
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT cohort_month, months_since, buyers, paid::DOUBLE AS revenue, cohort_size,
       sum(paid) OVER (PARTITION BY cohort_month ORDER BY months_since)::DOUBLE
           AS cumulative_revenue,
       cumulative_revenue / cohort_size AS value_per_buyer
FROM months
JOIN (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL) USING (cohort_month)
