-- Lists every subset of every basket, so it suits small baskets only.
-- uses: latest_orders
WITH RECURSIVE lines AS (
    SELECT DISTINCT (customer_id, order_timestamp) AS basket, product_id
    FROM latest_orders
    WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL AND product_id IS NOT NULL
), shares AS (
    SELECT *, (SELECT count(DISTINCT basket) FROM lines) AS total,
           count(*) OVER (PARTITION BY product_id) AS product_baskets
    FROM lines
), subsets AS (
    SELECT basket, total, [product_id] AS members, product_baskets / total AS by_chance FROM shares
    UNION ALL
    SELECT basket, shares.total, list_append(members, product_id),
           by_chance * product_baskets / shares.total
    FROM subsets JOIN shares USING (basket)
    WHERE product_id > members[-1]
)
SELECT array_to_string(members, ',') AS products, len(members)::INTEGER AS set_size,
       count(*) AS baskets, count(*) / total AS support, count(*) / total / min(by_chance) AS lift
FROM subsets
WHERE len(members) >= 2
GROUP BY members, total
HAVING count(*) >= 2 AND count(*) * 2000 >= total
