-- uses: timed_page_views, timed_orders
SELECT event_id, views.customer_id, event_timestamp AS checkout_at,
       min(order_timestamp) AS first_order_at, count(order_timestamp) > 0 AS matched
FROM timed_page_views AS views
LEFT JOIN timed_orders
       ON timed_orders.customer_id = views.customer_id AND order_id IS NOT NULL AND total_amount > 0
      AND order_timestamp BETWEEN event_timestamp AND event_timestamp + INTERVAL 10 MINUTE
WHERE page_type = 'conversion'
  AND event_id IS NOT NULL AND views.customer_id IS NOT NULL AND event_timestamp IS NOT NULL
GROUP BY ALL
