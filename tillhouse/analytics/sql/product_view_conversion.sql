-- uses: latest_orders, merge_events_once
SELECT product_id, count(*) AS views,
       count(*) FILTER (customer_id IS NOT NULL AND event_timestamp IS NOT NULL) AS known_views,
       count(*) FILTER (converted) AS converted_views,
       converted_views / nullif(known_views, 0) AS conversion_rate
FROM (
    SELECT *, EXISTS (
        SELECT 1 FROM latest_orders
        WHERE latest_orders.customer_id = viewed.customer_id
          AND latest_orders.product_id = viewed.product_id
          AND order_timestamp BETWEEN event_timestamp AND event_timestamp + INTERVAL 24 HOUR
    ) AS converted
    FROM (
        SELECT *, regexp_split_to_array(url[10:], '[/?#]')[1] AS product_id
        FROM merge_events_once
        WHERE starts_with(url, '/product/')
    ) AS viewed
)
WHERE product_id <> ''
GROUP BY product_id
