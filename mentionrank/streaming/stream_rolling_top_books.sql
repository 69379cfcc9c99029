-- The top 100 of the seven days before each UTC midnight.
WITH windows AS (
    SELECT query,
           ((created_at AT TIME ZONE 'UTC')::DATE + unnest([1, 2, 3, 4, 5, 6, 7]))::TIMESTAMP
               AT TIME ZONE 'UTC' AS window_end
    FROM ${counted_mentions}
    WHERE created_at IS NOT NULL
)
SELECT window_end, query,
       (row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, query))::INTEGER AS rank,
       count(*) AS mentions
FROM windows
GROUP BY window_end, query
QUALIFY rank <= 100
