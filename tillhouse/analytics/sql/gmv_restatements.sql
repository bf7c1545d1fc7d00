-- uses: staged_orders
WITH sums AS (
    SELECT order_date, loads.load_date,
           count(*) FILTER (sent.load_date = loads.load_date) AS added_rows,
           ifnull(sum(total_amount) FILTER (sent.load_date = loads.load_date), 0) AS added,
           ifnull(sum(total_amount) FILTER (sent.load_date <= loads.load_date), 0) AS reported,
           sum(total_amount) AS final
    FROM (SELECT DISTINCT order_date, load_date FROM staged_orders) AS loads
    JOIN staged_orders AS sent USING (order_date)
    GROUP BY ALL
)
SELECT order_date, load_date, added_rows, added::DOUBLE AS added_gmv,
       reported::DOUBLE AS reported_gmv, reported / nullif(final, 0) AS share_of_final
FROM sums
