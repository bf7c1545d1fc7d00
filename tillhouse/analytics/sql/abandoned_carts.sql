-- uses: numbered_session_views, session_summary, latest_orders
SELECT session_id, customer_id, first_cart_at, last_cart_at, cart_views,
       converted AS reached_checkout
FROM session_summary
JOIN (
    SELECT session_id, min(event_timestamp) AS first_cart_at, max(event_timestamp) AS last_cart_at,
           count(*) AS cart_views
    FROM numbered_session_views
    WHERE page_type = 'cart'
    GROUP BY session_id
) USING (session_id)
WHERE customer_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM latest_orders
    WHERE latest_orders.customer_id = session_summary.customer_id
      AND order_timestamp BETWEEN first_cart_at AND last_cart_at + INTERVAL 24 HOUR
)
