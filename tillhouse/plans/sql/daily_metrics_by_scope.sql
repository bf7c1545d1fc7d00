-- The daily metrics over 'all' loads and over the 'past' ones, which leave out the newest.
-- Whole cents keep the two rounded quotients exact.
-- uses: staged_orders
WITH totals AS (
    SELECT scope, order_date,
           count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS buyers,
           (sum(total_amount) * 100)::HUGEINT AS cents, count(total_amount) AS amounts,
           count(*) FILTER (is_high_value_order) AS high_value,
           sum(if(status = 'COMPLETED', total_amount, 0)) AS completed
    FROM (SELECT *, unnest(['all', 'past']) AS scope FROM staged_orders)
    WHERE scope = 'all' OR load_date < (SELECT max(load_date) FROM raw_orders)
    GROUP BY scope, order_date
), series AS (
    SELECT *, list(cents) OVER (PARTITION BY scope ORDER BY order_date NULLS LAST) AS so_far,
           so_far[-2] AS earlier
    FROM totals
)
SELECT scope, order_date, orders AS total_orders, buyers AS active_customers,
       cents / 100 AS daily_gmv,
       (2 * cents + amounts) // nullif(2 * amounts, 0) / 100 AS average_order_value,
       high_value AS high_value_orders_count,
       completed::DOUBLE AS completed_revenue,
       list_sum(so_far[-7:]) / 100 AS rolling_7d_gmv,
       list_sum(so_far) / 100 AS cumulative_gmv,
       earlier / 100 AS prev_day_gmv,
       sign(cents - earlier) * ((20000 * abs(cents - earlier) + earlier) // nullif(2 * earlier, 0))
           / 100 AS dod_growth_rate_pct
FROM series
