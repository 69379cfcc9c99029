-- The week's mentions of each book, and those in posts that mention no narrower key.
WITH keys AS ${build_catalog},
found AS MATERIALIZED ${week_mentions_of_keys},
borrowed AS (
    SELECT DISTINCT post_id, broad_query AS query, true AS is_borrowed
    FROM found JOIN ${overlapping_keys} ON found.query = narrow_query AND extra_words > 0
)
SELECT query, count(*) AS mentions, count(*) - count(is_borrowed) AS own_mentions
FROM found LEFT JOIN borrowed USING (post_id, query)
GROUP BY query
