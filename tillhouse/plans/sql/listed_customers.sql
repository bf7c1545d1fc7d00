-- Each load's customers with standardised attributes and their id uncut.
-- uses: silver_customers
SELECT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
       lower(trim(email, ' ')) AS email, trim(tier, ' ') AS customer_tier,
       trim(city, ' ') AS city, updated_at, load_date
FROM silver_customers
WHERE customer_id IS NOT NULL
