-- uses: merge_customers_current, latest_orders, merge_events_once
SELECT id AS customer_id, count(is_listed) > 0 AS has_profile,
       max(email) AS email, max(customer_tier) AS customer_tier, max(city) AS city,
       count(order_id) AS total_orders, coalesce(sum(total_amount), 0)::DOUBLE AS gmv,
       coalesce(sum(total_amount) FILTER (status = 'COMPLETED'), 0)::DOUBLE AS completed_revenue,
       min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at,
       count(event_id) AS page_views, count(DISTINCT session_id) AS sessions,
       max(event_timestamp) AS last_seen_at
FROM (
    SELECT customer_id[:64] AS id, * FROM merge_customers_current
    UNION ALL BY NAME SELECT customer_id[:64] AS id, * FROM latest_orders
    UNION ALL BY NAME SELECT customer_id[:64] AS id, * FROM merge_events_once
)
WHERE id IS NOT NULL
GROUP BY id
