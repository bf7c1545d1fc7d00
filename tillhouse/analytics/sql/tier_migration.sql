-- uses: customer_versions
WITH arrivals AS (
    SELECT customer_id, valid_from, customer_tier AS to_tier,
           lag(customer_tier) OVER (PARTITION BY customer_id ORDER BY valid_from) AS from_tier
    FROM customer_versions
    WHERE valid_from IS NOT NULL AND customer_tier IS NOT NULL
    QUALIFY from_tier IS DISTINCT FROM to_tier
), stays AS (
    SELECT *, valid_from::DATE
              - lag(valid_from::DATE) OVER (PARTITION BY customer_id ORDER BY valid_from) AS stay
    FROM arrivals
)
SELECT date_trunc('month', valid_from)::DATE AS move_month, from_tier, to_tier, count(*) AS moves,
       count(DISTINCT customer_id) AS customers, avg(stay) AS mean_days_in_tier
FROM stays
WHERE from_tier IS NOT NULL
GROUP BY ALL
