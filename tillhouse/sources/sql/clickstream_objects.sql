-- The data lines of the page-view files, each with its JSON object or null.
SELECT file_id, line_no, load_date, line,
       CASE WHEN json_valid(line) AND ltrim(line) LIKE '{%' THEN line END AS fields
FROM clickstream_file_lines
WHERE trim(line) <> ''
