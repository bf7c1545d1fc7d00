-- uses: latest_orders
WITH listings AS (
    SELECT DISTINCT ON (product_id) * FROM raw_products ORDER BY name, category, base_price
), prices AS (
    SELECT DISTINCT ON (product_id) product_id, unit_price, order_timestamp
    FROM latest_orders
    WHERE unit_price IS NOT NULL AND order_timestamp IS NOT NULL
    ORDER BY order_timestamp DESC, order_id DESC
)
SELECT ids.product_id, md5(ids.product_id) AS product_sk,
       listings.product_id IS NOT NULL AS in_catalog,
       name AS product_name, category AS product_category, base_price,
       unit_price::DOUBLE AS current_unit_price, order_timestamp AS priced_at
FROM (SELECT product_id FROM raw_products UNION SELECT product_id FROM latest_orders) AS ids
LEFT JOIN listings ON listings.product_id = ids.product_id
LEFT JOIN prices ON prices.product_id = ids.product_id
WHERE ids.product_id IS NOT NULL
