-- For each key, the ten keys that share most posts with it and are not nested with it.
WITH found AS MATERIALIZED (SELECT post_id, query FROM ${counted_mentions}),
pairs AS (
    SELECT a.query, b.query AS other_query, count(*) AS shared_posts,
           regexp_extract_all(lower(replace(a.query, '%20', ' ')), '[\p{L}\p{N}_]+') AS words,
           regexp_extract_all(lower(replace(b.query, '%20', ' ')), '[\p{L}\p{N}_]+') AS other_words
    FROM found a JOIN found b USING (post_id)
    GROUP BY a.query, b.query
    HAVING count(*) >= 2
)
SELECT query, other_query, shared_posts,
       (row_number() OVER (PARTITION BY query ORDER BY shared_posts DESC, other_query))::INTEGER AS rank
FROM pairs
WHERE NOT list_has_all(words, other_words) AND NOT list_has_all(other_words, words)
QUALIFY rank <= 10
