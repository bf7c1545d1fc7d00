-- uses: order_cells, customer_cells, clickstream_objects
SELECT dataset, file_id, line_no, load_date, reason, line
FROM (
    SELECT 'orders' AS dataset, *, CASE
        WHEN len(cells) <> 8 THEN 'malformed'
        WHEN NOT regexp_full_match(cells[4], '[+-]?[0-9]+')
          OR cells[4] IS NOT NULL AND try_cast(cells[4] AS INTEGER) IS NULL
          OR cells[5] IS NOT NULL AND try_cast(cells[5] AS DOUBLE) IS NULL
          OR cells[6] IS NOT NULL AND try_cast(cells[6] AS DOUBLE) IS NULL THEN 'bad_number'
        WHEN list_count(cells[1:3]) < 3 THEN 'missing_key'
        WHEN try_cast(cells[8] AS TIMESTAMP) IS NULL THEN 'bad_time' END AS reason
    FROM order_cells
    UNION ALL BY NAME
    SELECT 'customers' AS dataset, *, CASE
        WHEN len(cells) <> 7 THEN 'malformed'
        WHEN cells[1] IS NULL THEN 'missing_key'
        WHEN try_cast(cells[7] AS TIMESTAMP) IS NULL THEN 'bad_time' END AS reason
    FROM customer_cells
    UNION ALL BY NAME
    SELECT 'clickstream' AS dataset, *, CASE
        WHEN fields IS NULL THEN 'malformed'
        WHEN (fields ->> 'event_id') IS NULL OR (fields ->> 'session_id') IS NULL THEN 'missing_key'
        WHEN try_cast(fields ->> 'event_timestamp' AS TIMESTAMP) IS NULL THEN 'bad_time'
        END AS reason
    FROM clickstream_objects
)
WHERE reason IS NOT NULL
