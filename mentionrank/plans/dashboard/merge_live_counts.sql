-- The leaderboard with the mentions since each book's watermark.
SELECT query, (row_number() OVER (ORDER BY b.mentions + delta DESC, query))::INTEGER AS rank, b.rank AS batch_rank,
       shortened_title, author, year, b.mentions + delta AS mentions, delta, delta > 0 AS is_updated,
       CASE WHEN delta > 0 THEN delta || ' mentions of ' || shortened_title || ' by ' || author || ' since '
            || strftime(watermark AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%gZ.') END AS note
FROM ${weekly_leaderboard} b JOIN ${mentions_since_watermark} USING (query)
