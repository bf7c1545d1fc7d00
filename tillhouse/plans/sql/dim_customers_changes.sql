-- uses: customer_versions
WITH marked AS (
    SELECT *, row_number() OVER in_time = 1
              OR customer_tier IS DISTINCT FROM lag(customer_tier) OVER in_time
              OR city IS DISTINCT FROM lag(city) OVER in_time AS opens
    FROM customer_versions
    WHERE valid_from IS NOT NULL
    WINDOW in_time AS (PARTITION BY customer_id ORDER BY valid_from)
), runs AS (
    SELECT *, count_if(opens) OVER (PARTITION BY customer_id ORDER BY valid_from) AS run FROM marked
)
SELECT customer_sk, customer_id, first_name, last_name, email, customer_tier, city, valid_from,
       (max(valid_to) OVER whole_run)::VARCHAR AS valid_to,
       bool_or(is_current) OVER whole_run AS is_current,
       count(*) OVER whole_run AS snapshots
FROM runs
WINDOW whole_run AS (PARTITION BY customer_id, run)
QUALIFY opens
