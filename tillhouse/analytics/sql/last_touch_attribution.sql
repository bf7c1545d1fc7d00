-- uses: merge_orders_latest, merge_events_once
SELECT DISTINCT ON (order_id) order_id, orders.customer_id, order_timestamp, total_amount,
       event_id AS touch_event_id, event_timestamp AS touch_at, referral_source
FROM merge_orders_latest AS orders
LEFT JOIN merge_events_once AS views
       ON views.customer_id = orders.customer_id AND referral_source IS NOT NULL
      AND event_timestamp BETWEEN order_timestamp - INTERVAL 168 HOUR AND order_timestamp
ORDER BY event_timestamp DESC, event_id DESC
