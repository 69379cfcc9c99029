-- How far the ISBNs of each crawl get.
WITH isbn_keys AS (SELECT isbn, query FROM raw_books LEFT JOIN ${normalize_search_text} USING (src_ord)),
reached AS (
    SELECT isbn,
           bool_or(query IN (SELECT query FROM ${build_catalog})) AS tracked,
           bool_or(query IN (SELECT query FROM ${match_mentions})) AS mentioned
    FROM isbn_keys
    GROUP BY isbn
)
SELECT crawl, count(c.isbn) AS isbns, count(r.isbn) AS looked_up,
       count(*) FILTER (r.tracked) AS tracked, count(*) FILTER (r.mentioned) AS mentioned
FROM (SELECT DISTINCT crawl, isbn FROM ${crawl_captures}) c
LEFT JOIN reached r ON c.isbn = r.isbn
GROUP BY crawl
