-- The mentions of `keys` that were written in the counted week.
SELECT post_id, query
FROM ${mentions_of_keys}
WHERE created_at >= TIMESTAMPTZ '2024-01-22 00:00:00Z' AND created_at < TIMESTAMPTZ '2024-01-29 00:00:00Z'
