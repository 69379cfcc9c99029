-- The newest counts without a catalog book.
WITH known AS (
    SELECT query, bool_or(verdict = 'author_only') AS author_only
    FROM ${validate_book_records}
    GROUP BY ALL
)
SELECT query, total_count,
       CASE WHEN author_only IS NULL THEN 'unknown_book'
            WHEN len(list_distinct(words)) < 3 THEN 'too_few_words'
            WHEN list_distinct(map_values(list_histogram(words))) = [2] THEN 'doubled_phrase'
            WHEN author_only THEN 'author_only'
            ELSE 'incomplete_metadata' END AS reason
FROM (SELECT *, string_split(trim(query, '()'), '%20') AS words FROM ${publish_latest_counts} WHERE query IS NOT NULL)
LEFT JOIN known USING (query)
WHERE query NOT IN (SELECT query FROM ${build_catalog})
