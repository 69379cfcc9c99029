-- For each catalog key, all keys that it reaches through links.
WITH RECURSIVE books AS MATERIALIZED ${build_catalog},
named AS ${displayed_books},
links AS (
    SELECT query, ['first', shortened_title, first_name] AS link FROM named WHERE first_name IS NOT NULL
    UNION SELECT query, ['last', shortened_title, surname_key] FROM named WHERE surname_key IS NOT NULL
    UNION SELECT query, ['isbn', isbn] FROM raw_books JOIN ${normalize_search_text} USING (src_ord)
          WHERE isbn IS NOT NULL AND query IN (SELECT query FROM books)
),
edges AS MATERIALIZED (SELECT DISTINCT a.query, b.query AS other FROM links a JOIN links b USING (link)),
reach(query, other) AS (
    SELECT query, query FROM books
    UNION SELECT reach.query, edges.other FROM reach JOIN edges ON reach.other = edges.query
)
SELECT query, min(other) AS work_query, count(*) AS work_size FROM reach GROUP BY query
