-- uses: buyer_days
SELECT order_date, count(*) FILTER (order_date = first_date) AS new_buyers,
       count(*) FILTER (order_date > first_date) AS repeat_buyers,
       avg((order_date > first_date)::INTEGER) AS repeat_share
FROM buyer_days
GROUP BY order_date
