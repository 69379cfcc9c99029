-- The week's count of each key in the hundred busiest packs.
WITH kept AS (
    SELECT message_id FROM ${count_pack_mentions} WHERE pack_count > 0 ORDER BY pack_count DESC, message_id LIMIT 100
),
keys AS MATERIALIZED (SELECT DISTINCT query FROM ${queued_keys} JOIN kept USING (message_id))
SELECT * FROM ${week_counts_of_keys}
