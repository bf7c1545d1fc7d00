-- uses: staged_orders
SELECT load_date, count(*) AS row_count,
       count(*) FILTER (
           customer_id IS NULL OR order_date IS NULL OR coalesce(total_amount, 0) <= 0
           OR status NOT IN ('COMPLETED', 'PENDING', 'CANCELLED', 'REFUNDED')
       ) AS faulty_rows,
       faulty_rows * 100 <= row_count * 3 AS published,
       if(published, row_count, 0) AS published_rows
FROM staged_orders
GROUP BY load_date
