SELECT dataset || coalesce(strftime(load_date, '/year=%Y/month=%m/day=%d'), '') AS folder,
       dataset,
       count(*) AS row_count,
       sum(len(list_filter(texts, lambda cell: cell <> '')) + list_count(numbers))::BIGINT
           AS filled_cells,
       coalesce(sum(list_sum(list_transform(texts, lambda cell: length(cell)))), 0)::BIGINT
           AS text_length
FROM (
    SELECT 'orders' AS dataset, load_date,
           [order_id, customer_id, product_id, status, order_timestamp] AS texts,
           [quantity, unit_price, total_amount] AS numbers
    FROM raw_orders
    UNION ALL
    SELECT 'customers', load_date,
           [customer_id, first_name, last_name, email, tier, city, updated_at], []
    FROM raw_customers
    UNION ALL
    SELECT 'clickstream', load_date,
           [event_id, session_id, customer_id, url, device, referral_source, event_timestamp], []
    FROM raw_clickstream
    UNION ALL
    SELECT 'products', NULL, [product_id, name, category], [base_price] FROM raw_products
)
GROUP BY dataset, load_date
