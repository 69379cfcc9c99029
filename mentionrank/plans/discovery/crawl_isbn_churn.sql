-- The ISBNs that each crawl adds to all earlier ones, and loses from the one before.
WITH captured AS ${crawl_captures},
found AS (SELECT DISTINCT crawl, isbn FROM captured WHERE isbn IS NOT NULL),
crawls AS (
    SELECT crawl, count(*) AS captures, count(isbn) AS product_captures, count(DISTINCT isbn) AS isbns,
           lag(crawl) OVER (ORDER BY crawl) AS previous
    FROM captured
    GROUP BY crawl
)
SELECT crawl, captures, product_captures, isbns,
       (SELECT count(*) FROM (SELECT min(crawl) AS first_crawl FROM found GROUP BY isbn)
        WHERE first_crawl = c.crawl) AS new_isbns,
       (SELECT count(*) FROM (SELECT isbn FROM found f WHERE f.crawl = c.previous
                              EXCEPT SELECT isbn FROM found f WHERE f.crawl = c.crawl)) AS lost_isbns
FROM crawls c
