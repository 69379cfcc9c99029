-- The caption and the sample posts of the leaderboard, as published on 30 January 2024.
SELECT panel, position, text, TIMESTAMPTZ '2024-01-30 00:00:00Z' AS published_at,
       query, rank, shortened_title, author, post_id, created_at, username
FROM (
    SELECT 'caption' AS panel, 1 AS position,
           format('{:,}', count(*)) || ' books tracked, January 23, 2024 00:00:00 — January 30, 2024 00:00:00' AS text
    FROM ${build_catalog}
    UNION ALL BY NAME
    SELECT 'posts' AS panel, * FROM ${recent_posts} JOIN ${weekly_leaderboard} USING (query)
)
