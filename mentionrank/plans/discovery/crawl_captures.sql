-- Every capture of every crawl, with its ISBN if it is a product page.
SELECT crawl,
       nullif(regexp_extract(url, '^https://www\.shop\.example/[^/]*/dp/([01][0-9]{9})/', 1), '') AS isbn
FROM crawl_index
