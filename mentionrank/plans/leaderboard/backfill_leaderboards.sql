-- The top 100 of every counting run.
WITH books AS (
    SELECT * FROM ${run_readings} JOIN (SELECT * EXCLUDE (run_id) FROM ${build_catalog}) USING (query)
)
SELECT * EXCLUDE (isbn) FROM ${ranked_books}
