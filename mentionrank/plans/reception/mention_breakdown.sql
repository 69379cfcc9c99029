-- Each key's mentions by kind of post, and its busiest account.
WITH found AS MATERIALIZED ${counted_mentions},
busiest AS (
    SELECT query, author_id AS top_author_id, count(*) AS top_posts
    FROM found
    WHERE author_id IS NOT NULL
    GROUP BY query, author_id
    QUALIFY row_number() OVER (PARTITION BY query ORDER BY count(*) DESC, author_id) = 1
)
SELECT query, count(*) AS mentions, count(*) FILTER (is_retweet) AS retweets, count(*) FILTER (is_reply) AS replies,
       count(DISTINCT author_id) AS accounts, top_author_id, top_posts / count(*) AS top_author_share
FROM found LEFT JOIN busiest USING (query)
GROUP BY query, top_author_id, top_posts
