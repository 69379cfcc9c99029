-- The catalog of all metadata records.
WITH records AS (SELECT *, 0 AS scope, (run_id, src_ord) AS arrival FROM raw_books)
SELECT query, src_ord, run_id, isbn, title, title_short, author_text, publisher, pages,
       date_published, image, binding
FROM ${catalog_of_records}
