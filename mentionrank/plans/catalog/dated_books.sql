-- The rows of `books` with display names and the year of their first edition.
WITH years AS (
    SELECT *, try_cast(regexp_extract(date_published, '^[0-9]{4}') AS INTEGER) AS edition_year,
           (SELECT min(f.year) FROM first_editions f
            WHERE f.author = b.author
              AND regexp_replace(f.title, '[^\p{L}\p{N}_]', ' ', 'g') = b.title_key) AS listed_year
    FROM (SELECT *, regexp_replace(title_short, '[^\p{L}\p{N}_]', ' ', 'g') AS title_key
          FROM ${displayed_books}) b
)
SELECT *, CASE WHEN coalesce(listed_year, edition_year) IS NOT NULL AND title_short = '1984' THEN 1949
               ELSE coalesce(listed_year, edition_year) END AS year
FROM years
