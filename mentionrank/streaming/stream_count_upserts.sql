-- Each request's newest count of any run.
SELECT request_url, start_date, end_date, total_count, run_id
FROM book_counts
QUALIFY row_number() OVER (PARTITION BY request_url
                           ORDER BY start_date DESC, end_date DESC, total_count DESC NULLS LAST, run_id DESC) = 1
