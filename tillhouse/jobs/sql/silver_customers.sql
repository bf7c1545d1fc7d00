SELECT load_date, customer_id, first_name, last_name, email, tier, city,
       try_cast(raw.updated_at AS TIMESTAMP) AS updated_at,
       load_date = (SELECT max(load_date) FROM raw_customers) AS in_snapshot
FROM raw_customers AS raw
QUALIFY row_number() OVER (
    PARTITION BY load_date, customer_id
    ORDER BY try_cast(raw.updated_at AS TIMESTAMP) DESC NULLS LAST,
             first_name, last_name, email, tier, city
) = 1
