-- uses: listed_customers
SELECT * EXCLUDE (load_date) REPLACE (customer_id[:64] AS customer_id) FROM listed_customers
