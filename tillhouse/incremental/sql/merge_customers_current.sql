-- uses: listed_customers
SELECT * EXCLUDE (load_date),
       min(load_date) OVER (PARTITION BY customer_id) AS first_load_date,
       max(load_date) OVER (PARTITION BY customer_id) AS last_load_date,
       last_load_date = (SELECT max(load_date) FROM raw_customers) AS is_listed
FROM (SELECT * REPLACE (customer_id[:64] AS customer_id) FROM listed_customers)
QUALIFY row_number() OVER (
    PARTITION BY customer_id
    ORDER BY updated_at DESC NULLS LAST, load_date DESC,
             first_name, last_name, email, customer_tier, city
) = 1
