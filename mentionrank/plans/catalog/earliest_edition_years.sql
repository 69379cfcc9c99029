-- The editions and years of all records behind each catalog key.
SELECT query, count(DISTINCT isbn) AS editions, min(year) AS earliest_year, max(year) AS latest_year,
       first(src_ord ORDER BY year, src_ord) FILTER (year IS NOT NULL) AS earliest_src_ord
FROM (SELECT *, try_cast(regexp_extract(date_published, '^[0-9]{4}') AS INTEGER) AS year FROM raw_books)
JOIN ${normalize_search_text} USING (src_ord)
WHERE query IN (SELECT query FROM ${build_catalog})
GROUP BY query
