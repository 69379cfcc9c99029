-- The top 100 by the newest run's counts.
WITH books AS (SELECT *, '' AS run_id FROM ${join_counts_to_books})
SELECT * EXCLUDE (run_id, isbn) FROM ${ranked_books}
