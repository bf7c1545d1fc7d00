-- uses: dim_customers_changes
SELECT customer_sk, customer_id, customer_tier, city, valid_from, valid_to, is_current
FROM dim_customers_changes
