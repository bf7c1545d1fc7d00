-- uses: listed_customers, customer_versions
WITH past_snapshots AS (
    SELECT DISTINCT ON (customer_id[:64], updated_at) customer_id[:64] AS id, *
    FROM listed_customers
    WHERE load_date < (SELECT max(load_date) FROM raw_customers)
    ORDER BY first_name, last_name, email, customer_tier, city
), past AS (
    SELECT *, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS ended_at
    FROM past_snapshots
)
SELECT merged.* REPLACE (valid_to::VARCHAR AS valid_to),
       CASE WHEN past.id IS NULL THEN 'inserted'
            WHEN (past.first_name, past.last_name, past.email, past.customer_tier, past.city,
                  past.ended_at)
                 IS DISTINCT FROM
                 (merged.first_name, merged.last_name, merged.email, merged.customer_tier,
                  merged.city, if(is_current, NULL, valid_to)) THEN 'updated'
            ELSE 'unchanged' END AS change
FROM customer_versions AS merged
LEFT JOIN past ON past.id = merged.customer_id AND past.updated_at IS NOT DISTINCT FROM valid_from
