-- Readings of old books against the mean of their earlier ones.
WITH known AS (SELECT run_id, query, total_count FROM ${run_readings} WHERE total_count IS NOT NULL)
SELECT now.run_id, query, year, now.total_count AS mentions, count(*)::INTEGER AS earlier_runs,
       sum(earlier.total_count)::DOUBLE / count(*) AS earlier_mean
FROM known now JOIN known earlier USING (query) JOIN ${correct_publication_years} USING (query)
WHERE earlier.run_id < now.run_id AND year <= 2000 AND now.total_count >= 10
GROUP BY now.run_id, query, year, now.total_count
HAVING count(*) >= 2 AND now.total_count::HUGEINT * count(*) >= 3 * sum(earlier.total_count)
