-- uses: clickstream_objects
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY load_date) AS in_load
    FROM clickstream_objects
    WHERE fields IS NOT NULL
), declared AS (
    SELECT column_name AS field_name FROM (DESCRIBE raw_clickstream) WHERE column_name <> 'load_date'
), sent AS (
    SELECT file_id, line_no, entry.key AS field_name,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(entry.type) END AS json_type
    FROM objects, json_each(fields) AS entry
    QUALIFY row_number() OVER (PARTITION BY file_id, line_no, entry.key ORDER BY entry.id DESC) = 1
), typed AS (
    FROM sent
    UNION ALL
    SELECT file_id, line_no, field_name, 'absent'
    FROM (FROM objects, declared) ANTI JOIN sent USING (file_id, line_no, field_name)
)
SELECT load_date, field_name, json_type, count(*) AS line_count,
       count(*) / any_value(in_load) AS share,
       CASE WHEN field_name NOT IN (FROM declared) THEN 'undeclared'
            WHEN json_type = 'absent' THEN 'missing'
            WHEN json_type IN ('string', 'null') THEN 'ok'
            ELSE 'retyped' END AS drift,
       min(load_date) OVER (PARTITION BY field_name, json_type) AS first_seen
FROM typed JOIN objects USING (file_id, line_no)
GROUP BY load_date, field_name, json_type
