-- The first test that each record fails.
WITH records AS (SELECT * FROM raw_books),
checked AS (
    SELECT b.src_ord, b.run_id, k.query,
           CASE WHEN NOT regexp_matches(coalesce(array_to_string(b.authors, ''), ''), '[^\t-\r\x{85}\p{Z}]')
                    THEN 'no_authors'
                WHEN b.title IS NULL THEN 'no_title'
                WHEN b.pages IS NULL THEN 'no_pages'
                WHEN b.date_published IS NULL THEN 'no_date'
                WHEN len(list_distinct(words)) < 3 THEN 'too_few_words'
                WHEN list_distinct(map_values(list_histogram(words))) = [2] THEN 'doubled_phrase'
           END AS fault
    FROM raw_books b LEFT JOIN ${keyed_records} k USING (src_ord)
)
SELECT src_ord, query,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_number() OVER (PARTITION BY query, fault ORDER BY run_id, src_ord) > 1 THEN 'duplicate_key'
            WHEN src_ord IN (SELECT src_ord FROM ${build_catalog}) THEN 'kept'
            ELSE 'author_only'
       END AS verdict
FROM checked
