-- The newest record of each ISBN, fetched ones going before stored ones.
WITH stored AS (
    SELECT publisher, title, pages, date_published, authors, isbn, image, binding
    FROM raw_books
    WHERE isbn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY run_id DESC, src_ord DESC) = 1
),
fetched AS (
    SELECT publisher, title, pages, date_published, authors, isbn, image, binding
    FROM ${parse_metadata_responses}
    WHERE isbn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY isbn ORDER BY received_at DESC, response_id DESC, pos DESC) = 1
),
changed AS (SELECT * FROM fetched EXCEPT SELECT * FROM stored)
SELECT *, if(isbn IN (SELECT isbn FROM stored), 'updated', 'inserted') AS outcome FROM changed
UNION ALL
SELECT *, 'unchanged' FROM stored WHERE isbn NOT IN (SELECT isbn FROM changed)
