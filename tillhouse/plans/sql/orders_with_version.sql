-- Each staged order with the customer version in force, if there is one.
-- uses: staged_orders, customer_versions
SELECT staged_orders.*, customer_sk, customer_tier, city
FROM staged_orders
LEFT JOIN customer_versions
       ON customer_versions.customer_id = staged_orders.customer_id
      AND valid_from <= order_timestamp AND order_timestamp < valid_to
