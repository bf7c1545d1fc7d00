-- uses: customer_versions
SELECT customer_id, count(*) FILTER (valid_to < successor) AS gaps,
       count(*) FILTER (valid_to > successor) AS "overlaps",
       count(*) FILTER (is_current) AS current_rows
FROM (
    SELECT *, lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS successor
    FROM customer_versions
)
GROUP BY customer_id
HAVING gaps + "overlaps" > 0 OR current_rows <> 1
