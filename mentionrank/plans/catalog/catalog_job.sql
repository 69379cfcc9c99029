-- The catalog of stored and newly looked-up metadata, each key with its pack.
SELECT query, isbn, title_short, author_text, origin, pack_no, pack_no // 10 AS batch_no
FROM ${tracked_books}
