-- uses: silver_customers
SELECT * EXCLUDE (in_snapshot) FROM silver_customers WHERE in_snapshot
