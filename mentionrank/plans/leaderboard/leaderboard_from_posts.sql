-- The top 100 by the week's posts.
WITH books AS (
    SELECT * REPLACE ('' AS run_id)
    FROM ${weekly_mention_counts} JOIN ${build_catalog} USING (query)
    WHERE total_count > 0
)
SELECT * EXCLUDE (run_id, isbn) FROM ${ranked_books}
