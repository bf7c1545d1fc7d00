-- uses: timed_page_views
SELECT url, count(*) AS row_count, page_type FROM timed_page_views GROUP BY url, page_type
