-- The discovered ISBNs in ascending order, a thousand to a payload.
SELECT chunk_no, count(*)::INTEGER AS isbn_count, 'isbns=' || string_agg(isbn, ',' ORDER BY isbn) AS payload
FROM (SELECT isbn, (row_number() OVER (ORDER BY isbn) - 1) // 1000 AS chunk_no FROM ${discover_isbns})
GROUP BY chunk_no
