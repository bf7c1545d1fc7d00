WITH cells AS (
    SELECT 'orders' AS dataset, 'status' AS column_name, load_date, status AS value FROM raw_orders
    UNION ALL SELECT 'clickstream', 'device', load_date, device FROM raw_clickstream
    UNION ALL SELECT 'clickstream', 'referral_source', load_date, referral_source
              FROM raw_clickstream
    UNION ALL SELECT 'customers', 'tier', load_date, tier FROM raw_customers
    UNION ALL SELECT 'customers', 'city', load_date, city FROM raw_customers
), shares AS (
    SELECT dataset, column_name, loads.load_date, value,
           count(*) FILTER (cells.load_date = loads.load_date) AS own,
           count(*) FILTER (cells.load_date < loads.load_date) AS usual,
           own / sum(own) OVER load - usual / nullif(sum(usual) OVER load, 0) AS shift
    FROM (SELECT DISTINCT dataset, column_name, load_date FROM cells) AS loads
    JOIN cells USING (dataset, column_name)
    WHERE loads.load_date - cells.load_date BETWEEN 0 AND 7
    GROUP BY 1, 2, 3, 4
    WINDOW load AS (PARTITION BY dataset, column_name, loads.load_date)
)
SELECT dataset, column_name, load_date, sum(own)::BIGINT AS row_count,
       sum(usual)::BIGINT AS baseline_rows, count(*) FILTER (usual = 0) AS new_values,
       sum(abs(shift)) / 2 AS drift
FROM shares
GROUP BY ALL
