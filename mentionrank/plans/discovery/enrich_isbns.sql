-- All metadata records of the discovered ISBNs.
SELECT src_ord, run_id, publisher, title, pages, date_published, authors, isbn, image, binding
FROM raw_books
WHERE isbn IN (SELECT isbn FROM ${discover_isbns})
