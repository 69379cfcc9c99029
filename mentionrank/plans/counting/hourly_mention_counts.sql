-- Mentions per catalog book and UTC hour of writing.
SELECT query, start_date, start_date + INTERVAL 1 HOUR AS end_date, count(*) AS post_count
FROM (SELECT query, date_trunc('hour', created_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS start_date
      FROM ${match_mentions}
      WHERE created_at IS NOT NULL)
GROUP BY query, start_date
