-- Each board against the one before it.
WITH runs AS (SELECT run_id, row_number() OVER (ORDER BY run_id) AS run_no FROM book_counts GROUP BY run_id),
boards AS MATERIALIZED (
    SELECT run_no, query, rank, run_no - row_number() OVER (PARTITION BY query ORDER BY run_no) AS stay
    FROM ${backfill_leaderboards} JOIN runs USING (run_id)
),
present AS (
    SELECT run_no, query, rank, run_no > min(run_no) OVER (PARTITION BY query) AS seen_before,
           row_number() OVER (PARTITION BY query, stay ORDER BY run_no) AS streak
    FROM boards
)
SELECT run_id, query, rank, previous_rank,
       CASE WHEN rank IS NULL THEN 'dropped'
            WHEN previous_rank IS NULL THEN if(seen_before, 'returning', 'new')
            WHEN rank < previous_rank THEN 'up'
            WHEN rank > previous_rank THEN 'down'
            ELSE 'same' END AS movement,
       coalesce(streak, 0)::INTEGER AS streak
FROM present
FULL JOIN (SELECT run_no + 1 AS run_no, query, rank AS previous_rank FROM boards) USING (run_no, query)
JOIN runs USING (run_no)
WHERE run_no > 1
