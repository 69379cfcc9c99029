-- The keys in each pack of the newest run.
SELECT message_id, pos, query
FROM ${explode_pack_requests}
WHERE run_id = (SELECT max(run_id) FROM count_requests)
