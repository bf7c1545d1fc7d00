-- uses: stg_clickstream, customer_versions
SELECT event_id, session_id, views.customer_id, ifnull(customer_sk, md5('UNKNOWN')) AS customer_sk,
       customer_tier, city, page_type, event_timestamp, event_date
FROM stg_clickstream AS views
LEFT JOIN customer_versions
       ON customer_versions.customer_id = views.customer_id
      AND valid_from <= event_timestamp AND event_timestamp < valid_to
