-- Packs, and the halves of every group that ten or more posts mention, depth by depth.
WITH RECURSIVE keys AS MATERIALIZED ${queued_keys},
hits AS MATERIALIZED (SELECT message_id, pos, post_id FROM keys JOIN ${week_mentions_of_keys} USING (query)),
spans(message_id, first_pos, last_pos, depth) AS (
    SELECT message_id, 0, max(pos), 0 FROM keys GROUP BY message_id
    UNION ALL
    SELECT message_id, unnest([first_pos, (first_pos + last_pos) // 2 + 1]),
           unnest([(first_pos + last_pos) // 2, last_pos]), depth + 1
    FROM spans s
    WHERE first_pos < last_pos
      AND (SELECT count(DISTINCT post_id) FROM hits h
           WHERE h.message_id = s.message_id AND pos BETWEEN first_pos AND last_pos) >= 10
)
SELECT *, (SELECT count(DISTINCT post_id) FROM hits h
           WHERE h.message_id = s.message_id AND pos BETWEEN first_pos AND last_pos) AS post_count
FROM spans s
