-- The counts of the newest run.
SELECT start_date, end_date, request_url, total_count, query
FROM ${run_readings}
WHERE run_id = (SELECT max(run_id) FROM book_counts)
