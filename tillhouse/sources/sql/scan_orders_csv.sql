-- uses: order_cells
SELECT load_date, cells[1] AS order_id, cells[2] AS customer_id, cells[3] AS product_id,
       CASE WHEN regexp_full_match(cells[4], '[+-]?[0-9]+') THEN try_cast(cells[4] AS INTEGER) END
           AS quantity,
       try_cast(cells[5] AS DOUBLE) AS unit_price,
       try_cast(cells[6] AS DOUBLE) AS total_amount,
       cells[7] AS status, cells[8] AS order_timestamp
FROM order_cells
