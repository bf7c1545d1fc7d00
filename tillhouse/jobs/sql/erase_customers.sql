-- uses: silver_orders, silver_clickstream, silver_customers, dim_customers, fact_orders
-- uses: quarantine_rejected_orders, quarantine_bad_lines
WITH stored AS (
    SELECT 'silver_orders' AS table_name, customer_id, NULL AS customer_sk, total_amount,
           [customer_id] AS mentions
    FROM silver_orders
    UNION ALL
    SELECT 'silver_clickstream', customer_id, NULL, NULL, [customer_id] FROM silver_clickstream
    UNION ALL
    SELECT 'silver_customers', customer_id, NULL, NULL, [customer_id] FROM silver_customers
    UNION ALL
    SELECT 'dim_customers', customer_id, customer_sk, NULL, [customer_id] FROM dim_customers
    UNION ALL
    SELECT 'fact_orders', customer_id, customer_sk, total_amount, [customer_id] FROM fact_orders
    UNION ALL
    SELECT 'quarantine_rejected_orders', customer_id, NULL, NULL, [customer_id]
    FROM quarantine_rejected_orders
    UNION ALL
    SELECT 'quarantine_bad_lines', NULL, NULL, NULL, regexp_extract_all(line, '[A-Za-z0-9-]+')
    FROM quarantine_bad_lines
    UNION ALL
    SELECT 'requests', NULL, NULL, NULL, [customer_id] FROM erasure_requests
    WHERE trim(customer_id) <> ''
), normal AS (
    SELECT *, list_transform(mentions, lambda id: translate(
        trim(id, ' ')[:64], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    )) AS ids
    FROM stored
), judged AS (
    SELECT *, coalesce(
        list_has_any(ids, (SELECT list(ids[1]) FROM normal WHERE table_name = 'requests')), false
    ) AS erased
    FROM normal
)
SELECT table_name, if(erased, NULL, customer_id) AS customer_id, count(*) AS row_count,
       nullif(count(DISTINCT if(erased AND customer_sk NOTNULL, md5('UNKNOWN'), customer_sk)), 0)
           AS customer_keys,
       sum(total_amount) AS amount
FROM judged
WHERE NOT erased OR table_name LIKE '%orders'
GROUP BY 1, 2
