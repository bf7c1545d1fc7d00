WITH cells AS (
    SELECT 'raw_orders' AS table_name, column_name, cell FROM raw_orders UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (order_id, customer_id, product_id, status, order_timestamp))
    UNION ALL
    SELECT 'raw_products', column_name, cell FROM raw_products UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (product_id, name, category))
    UNION ALL
    SELECT 'raw_customers', column_name, cell FROM raw_customers UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (customer_id, first_name, last_name, email, tier, city, updated_at))
    UNION ALL
    SELECT 'raw_clickstream', column_name, cell FROM raw_clickstream UNPIVOT INCLUDE NULLS (
        cell FOR column_name
        IN (event_id, session_id, customer_id, url, device, referral_source, event_timestamp))
), counted AS (
    SELECT *, count(cell) OVER (PARTITION BY table_name, column_name, cell) AS copies FROM cells
), text_columns AS (
    SELECT DISTINCT table_name, column_name FROM information_schema.columns
    WHERE table_name IN ('raw_orders', 'raw_products', 'raw_customers', 'raw_clickstream')
      AND data_type = 'VARCHAR'
)
SELECT table_name, column_name, count(copies) AS row_count, row_count - count(cell) AS null_rows,
       count(*) FILTER (cell LIKE ' %' OR cell LIKE '% ') AS padded_rows,
       count(DISTINCT cell) AS distinct_values, max(length(cell))::INTEGER AS max_length,
       first(cell ORDER BY copies DESC, cell) AS top_value, coalesce(max(copies), 0) AS top_rows
FROM text_columns LEFT JOIN counted USING (table_name, column_name)
GROUP BY table_name, column_name
