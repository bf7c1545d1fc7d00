-- uses: silver_clickstream
SELECT event_date, page_type, device, referral_source,
       count(*) FILTER (age < 90) AS kept_views, count(*) FILTER (age >= 90) AS expired_views
FROM (
    SELECT *, max(load_date) OVER () - coalesce(event_date, load_date) AS age
    FROM silver_clickstream
)
GROUP BY ALL
