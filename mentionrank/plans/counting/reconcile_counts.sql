-- Each reported period with the posts that fall into it.
WITH periods AS (
    SELECT request_url, start_date, end_date, max(total_count) AS service_count FROM book_counts GROUP BY ALL
)
SELECT request_url, start_date, end_date, service_count,
       count(*) FILTER (created_at >= start_date AND created_at < end_date) AS post_count,
       service_count - post_count AS difference
FROM periods LEFT JOIN ${counted_mentions} ON query = regexp_extract(request_url, '(?s)=(.*)', 1)
GROUP BY request_url, start_date, end_date, service_count
