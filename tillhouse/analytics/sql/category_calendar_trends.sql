-- uses: staged_orders
WITH dated AS (
    SELECT * FROM staged_orders WHERE order_date IS NOT NULL
), calendar AS (
    SELECT product_category,
           unnest((SELECT generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)
                   FROM dated))::DATE AS order_date
    FROM (SELECT DISTINCT product_category FROM dated)
), daily AS (
    SELECT product_category, order_date, coalesce(sum(total_amount), 0) AS sold
    FROM (SELECT * FROM calendar UNION ALL BY NAME SELECT * FROM dated)
    GROUP BY ALL
)
SELECT product_category, order_date, sold::DOUBLE AS gmv,
       (sum(sold) OVER (series ROWS 6 PRECEDING))::DOUBLE AS rolling_7d_gmv,
       (sum(sold) OVER (series ROWS 27 PRECEDING))::DOUBLE AS rolling_28d_gmv,
       (sum(sold) OVER series)::DOUBLE AS cumulative_gmv,
       100 * (sold - lag(sold, 7) OVER series)::DOUBLE / nullif(lag(sold, 7) OVER series, 0)
           AS wow_growth_pct
FROM daily
WINDOW series AS (PARTITION BY product_category ORDER BY order_date)
