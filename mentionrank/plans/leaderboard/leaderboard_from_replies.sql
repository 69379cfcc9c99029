-- The top 100 by the replies to the newest run's single-book requests.
WITH books AS (
    SELECT c.* REPLACE (t.run_id AS run_id), total_count
    FROM ${sum_count_buckets} t
    JOIN ${build_catalog} c ON request_url = 'https://api.social.example/2/posts/counts/recent?query=' || query
    WHERE t.run_id = (SELECT max(run_id) FROM count_requests)
      AND request_url IN (SELECT request_url FROM count_requests r WHERE stage = 'book' AND r.run_id = t.run_id)
)
SELECT * EXCLUDE (run_id, isbn) FROM ${ranked_books}
