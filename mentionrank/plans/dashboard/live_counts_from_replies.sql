-- The leaderboard plus the total of the latest usable reply to each book's resume request.
WITH totals AS (
    WITH api_responses AS (SELECT *, '' AS run_id, 'counts' AS kind FROM resume_responses)
    FROM ${sum_count_buckets}
)
SELECT b.query,
       (row_number() OVER (ORDER BY b.mentions + coalesce(t.total_count, 0) DESC, b.query))::INTEGER AS rank,
       b.rank AS batch_rank, shortened_title, author, year, b.mentions AS batch_mentions,
       coalesce(t.total_count, 0) AS delta, b.mentions + delta AS mentions,
       c.end_date AS watermark, response_id, t.end_date AS counted_until
FROM ${weekly_leaderboard} b
JOIN ${publish_latest_counts} c USING (query)
LEFT JOIN totals t ON t.request_url = c.request_url || '&start_time='
    || replace(strftime(c.end_date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'), ':', '%3A')
