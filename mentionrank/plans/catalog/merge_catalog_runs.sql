-- Every key of any run's own catalog, with the record of its earliest run.
WITH records AS (SELECT *, run_id AS scope, src_ord AS arrival FROM raw_books)
SELECT query, src_ord, isbn, title_short, author_text, run_id AS first_run,
       max(run_id) OVER same_key AS last_run, (count(*) OVER same_key)::INTEGER AS runs
FROM ${catalog_of_records}
WINDOW same_key AS (PARTITION BY query)
QUALIFY run_id = min(run_id) OVER same_key
