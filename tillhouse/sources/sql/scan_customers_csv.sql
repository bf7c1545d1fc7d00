-- uses: customer_cells
SELECT load_date, cells[1] AS customer_id, cells[2] AS first_name, cells[3] AS last_name,
       cells[4] AS email, cells[5] AS tier, cells[6] AS city, cells[7] AS updated_at
FROM customer_cells
