-- The week's mentions of each work.
WITH keys AS MATERIALIZED ${edition_clusters},
found AS (
    SELECT *, count(*) OVER (PARTITION BY query) AS key_mentions
    FROM keys JOIN ${week_mentions_of_keys} USING (query)
)
SELECT work_query, work_size, count(DISTINCT post_id) AS mentions,
       first(query ORDER BY key_mentions DESC, query) AS best_query, max(key_mentions) AS best_mentions
FROM found
GROUP BY work_query, work_size
