-- uses: stg_customers
SELECT DISTINCT ON (customer_id, updated_at) * EXCLUDE (updated_at), updated_at AS valid_from
FROM stg_customers
ORDER BY first_name, last_name, email, customer_tier, city
