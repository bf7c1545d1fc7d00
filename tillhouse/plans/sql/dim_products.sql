-- uses: sold_products
SELECT md5(product_id) AS product_sk, * FROM sold_products
