-- All looked-up records, unchanged by their way through the files.
SELECT row_number() OVER (ORDER BY run_id, src_ord) - 1 AS row_no,
       publisher, title, pages, date_published, authors, isbn, image, binding
FROM raw_books
