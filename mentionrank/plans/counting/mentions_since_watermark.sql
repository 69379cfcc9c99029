-- Mentions between each key's watermark and the as-of time.
WITH keys AS (SELECT query, end_date AS watermark FROM ${publish_latest_counts} WHERE query IS NOT NULL)
SELECT query, watermark,
       count(*) FILTER (created_at >= watermark AND created_at < TIMESTAMPTZ '2024-01-31 00:00:00Z') AS delta
FROM keys LEFT JOIN ${mentions_of_keys} USING (query)
GROUP BY query, watermark
