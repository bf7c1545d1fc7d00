-- uses: timed_orders
SELECT *, row_number() OVER (
              PARTITION BY load_date, order_id
              ORDER BY order_timestamp DESC NULLS LAST, total_amount DESC NULLS LAST,
                       customer_id, product_id, quantity, unit_price, status, time_text
          ) AS copy_rank
FROM timed_orders
