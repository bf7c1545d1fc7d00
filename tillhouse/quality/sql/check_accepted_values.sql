-- uses: stg_orders
SELECT status, count(*) AS occurrences
FROM stg_orders
WHERE status NOT IN ('COMPLETED', 'PENDING', 'CANCELLED', 'REFUNDED')
GROUP BY status
