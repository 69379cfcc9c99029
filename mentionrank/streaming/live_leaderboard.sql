-- The leaderboard once all posts are read.
SELECT (row_number() OVER (ORDER BY b.mentions + coalesce(d.delta, 0) DESC, query))::INTEGER AS rank,
       query, shortened_title, author, year, b.mentions AS batch_mentions,
       coalesce(d.delta, 0) AS delta, b.mentions + coalesce(d.delta, 0) AS mentions
FROM ${weekly_leaderboard} b LEFT JOIN ${stream_mention_deltas} d USING (query)
