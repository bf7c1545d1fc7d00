SELECT cells[1] AS product_id, cells[2] AS name, cells[3] AS category,
       try_cast(cells[4] AS DOUBLE) AS base_price
FROM (
    SELECT list_transform(
               regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda cell: nullif(if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell), '')
           ) AS cells
    FROM product_file_lines
    WHERE line_no <> 1 AND trim(line) <> ''
)
