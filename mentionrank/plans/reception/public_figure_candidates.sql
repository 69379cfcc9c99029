-- Authors of whose posts fewer than half name one of their books.
WITH books AS ${build_catalog},
written AS MATERIALIZED (SELECT query, author FROM ${displayed_books}),
names AS (
    SELECT DISTINCT author, array_to_string(words, ' ') AS query
    FROM (SELECT author, regexp_extract_all(lower(author), '[\p{L}\p{N}_]+') AS words FROM written)
    WHERE len(list_distinct(words)) >= 2
),
keys AS (SELECT query FROM written UNION SELECT query FROM names),
found AS MATERIALIZED (SELECT post_id, query FROM ${mentions_of_keys})
SELECT author, count(*) AS name_posts, count(with_book) AS book_posts, book_posts / name_posts AS book_share,
       EXISTS (SELECT 1 FROM blocked_authors
               WHERE regexp_matches(author, replace(regexp_escape(pattern), '\.', '.'))) AS is_blocked
FROM (SELECT author, post_id FROM names JOIN found USING (query))
LEFT JOIN (SELECT DISTINCT author, post_id, true AS with_book FROM written JOIN found USING (query))
    USING (author, post_id)
GROUP BY author
HAVING name_posts >= 20 AND 2 * book_posts < name_posts
