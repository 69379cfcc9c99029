-- The previous run's board after the newest one was applied to it, in both modes.
WITH runs AS (SELECT run_id, row_number() OVER (ORDER BY run_id DESC) AS age FROM book_counts GROUP BY run_id),
boards AS MATERIALIZED (SELECT * FROM ${backfill_leaderboards} JOIN runs USING (run_id) WHERE age <= 2),
states AS (
    SELECT 'rebuild' AS mode, * FROM boards WHERE age = 1
    UNION ALL
    SELECT 'refresh', * FROM boards QUALIFY age = max(age) OVER (PARTITION BY query)
)
SELECT mode, query, (row_number() OVER (PARTITION BY mode ORDER BY mentions DESC, query))::INTEGER AS rank,
       shortened_title, author, year, mentions, run_id
FROM states
