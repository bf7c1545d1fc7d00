-- uses: scan_orders_csv
SELECT * FROM scan_orders_csv WHERE load_date = (SELECT max(load_date) FROM order_file_lines)
