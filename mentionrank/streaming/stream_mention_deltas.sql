-- All mentions from each key's watermark on.
WITH keys AS (SELECT query, end_date AS watermark FROM ${publish_latest_counts} WHERE query IS NOT NULL)
SELECT query, watermark, count(*) AS delta, max(created_at) AS last_mention_at
FROM keys JOIN ${mentions_of_keys} USING (query)
WHERE created_at >= watermark
GROUP BY query, watermark
