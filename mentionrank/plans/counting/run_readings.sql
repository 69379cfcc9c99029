-- The count that stands for each request in each run.
SELECT *, CASE WHEN starts_with(request_url, 'https://api.social.example/2/posts/counts/recent?query=')
               THEN substr(request_url, strpos(request_url, '=') + 1) END AS query
FROM book_counts
QUALIFY row_number() OVER (PARTITION BY run_id, request_url
                           ORDER BY start_date DESC, end_date DESC, total_count DESC NULLS LAST) = 1
