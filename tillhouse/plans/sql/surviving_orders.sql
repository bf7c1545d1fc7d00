-- uses: ranked_order_copies
SELECT load_date, * EXCLUDE (load_date, time_text, copy_rank)
FROM ranked_order_copies
WHERE copy_rank = 1
