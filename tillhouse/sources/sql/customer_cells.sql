-- The data lines of the customer files, split into cells; an empty cell is null.
SELECT file_id, line_no, load_date, line,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
           lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
       ) AS cells
FROM customer_file_lines
WHERE line_no <> 1 AND trim(line) <> ''
