-- The week's distinct posts about any key of each pack of the newest run.
WITH keys AS ${queued_keys}
SELECT message_id, count(DISTINCT post_id) AS pack_count
FROM (SELECT DISTINCT message_id FROM count_requests
      WHERE stage = 'pack' AND run_id = (SELECT max(run_id) FROM count_requests))
LEFT JOIN keys USING (message_id)
LEFT JOIN ${week_mentions_of_keys} USING (query)
GROUP BY message_id
