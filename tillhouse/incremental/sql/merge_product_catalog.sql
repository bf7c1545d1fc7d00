-- uses: scan_products_csv
WITH stored AS (
    SELECT DISTINCT ON (product_id) * FROM raw_products WHERE product_id IS NOT NULL
    ORDER BY name, category, base_price
), delivered AS (
    SELECT DISTINCT ON (product_id) * FROM scan_products_csv WHERE product_id IS NOT NULL
    ORDER BY name, category, base_price
)
SELECT delivered.*, stored.base_price AS previous_price,
       CASE WHEN stored.product_id IS NULL THEN 'inserted'
            WHEN stored IS DISTINCT FROM delivered THEN 'updated'
            ELSE 'unchanged' END AS change
FROM delivered LEFT JOIN stored ON stored.product_id = delivered.product_id
UNION ALL
SELECT *, base_price, 'retired' FROM stored ANTI JOIN delivered USING (product_id)
