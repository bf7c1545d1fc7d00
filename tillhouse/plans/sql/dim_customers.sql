-- uses: customer_versions
SELECT * REPLACE (valid_to::VARCHAR AS valid_to) FROM customer_versions
