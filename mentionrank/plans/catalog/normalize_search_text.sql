-- Each record's search text and key.
WITH records AS (SELECT * FROM raw_books)
SELECT src_ord, title_short, author_text, search_text, query FROM ${keyed_records}
