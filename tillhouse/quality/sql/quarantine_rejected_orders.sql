-- uses: ranked_order_copies
SELECT load_date, order_id, customer_id, product_id, quantity, unit_price, total_amount, status,
       time_text AS order_timestamp,
       CASE WHEN order_id IS NULL THEN 'null_id'
            WHEN copy_rank > 1 THEN 'duplicate'
            WHEN coalesce(total_amount, 0) <= 0 THEN 'bad_amount' END AS reason
FROM ranked_order_copies
WHERE reason IS NOT NULL
