-- The top 100 by the week's posts, among the books of the newest crawl.
WITH records AS (SELECT *, 0 AS scope, (run_id, src_ord) AS arrival FROM ${enrich_isbns}),
keys AS MATERIALIZED ${catalog_of_records},
books AS (
    SELECT * REPLACE ('' AS run_id) FROM ${week_counts_of_keys} JOIN keys USING (query) WHERE total_count > 0
)
SELECT * EXCLUDE (run_id) FROM ${ranked_books}
