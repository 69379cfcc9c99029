-- Each distinct post with each `query` of `keys` that has no word which the post lacks.
WITH distinct_posts AS (SELECT DISTINCT * FROM posts),
key_words AS (
    SELECT DISTINCT query, regexp_extract_all(lower(replace(query, '%20', ' ')), '[\p{L}\p{N}_]+') AS needed
    FROM keys
),
post_words AS (
    SELECT post_id, list_distinct(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS held FROM distinct_posts
),
-- Joining on one word of the key first only saves time.
candidates AS (
    SELECT post_id, query, needed
    FROM (SELECT post_id, unnest(held) AS word FROM post_words)
    JOIN (SELECT *, list_max(list_transform(needed, lambda w: {'size': length(w), 'word': w})).word AS word
          FROM key_words) USING (word)
)
SELECT distinct_posts.*, query
FROM candidates JOIN post_words USING (post_id) JOIN distinct_posts USING (post_id)
WHERE list_has_all(held, needed)
