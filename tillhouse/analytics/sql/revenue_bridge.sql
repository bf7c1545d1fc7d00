-- Whole cents keep the rounded value at the earlier price exact.
-- uses: staged_orders
WITH sold AS (
    SELECT date_trunc('month', order_date)::DATE AS month, product_category, product_id,
           sum(quantity) AS units, (sum(total_amount) * 100)::HUGEINT AS cents
    FROM staged_orders
    WHERE order_date IS NOT NULL AND total_amount IS NOT NULL AND quantity > 0
    GROUP BY ALL
), paired AS (
    SELECT coalesce(this.month, (past.month + INTERVAL 1 MONTH)::DATE) AS order_month,
           coalesce(this.product_category, past.product_category) AS product_category,
           this.cents AS cents_now, past.cents AS cents_before,
           (2 * past.cents * this.units + past.units) // (2 * past.units) AS at_earlier_price
    FROM sold AS this
    FULL JOIN sold AS past
           ON past.month + INTERVAL 1 MONTH = this.month
          AND past.product_category IS NOT DISTINCT FROM this.product_category
          AND past.product_id IS NOT DISTINCT FROM this.product_id
)
SELECT order_month, product_category,
       ifnull(sum(cents_before), 0) / 100 AS previous_gmv,
       ifnull(sum(at_earlier_price - cents_before), 0) / 100 AS volume_effect,
       ifnull(sum(cents_now - at_earlier_price), 0) / 100 AS price_effect,
       sum(if(cents_before IS NULL, cents_now, 0)) / 100 AS new_products_effect,
       sum(if(cents_now IS NULL, -cents_before, 0)) / 100 AS lost_products_effect,
       ifnull(sum(cents_now), 0) / 100 AS gmv
FROM paired
WHERE order_month <= (SELECT max(month) FROM sold)
GROUP BY ALL
