-- The hundred busiest packs of each run, by their landed counts.
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY total_count DESC, request_url))::INTEGER AS rank,
       request_url, total_count AS pack_count
FROM ${sum_count_buckets}
SEMI JOIN (SELECT * FROM count_requests WHERE stage = 'pack') USING (run_id, request_url)
WHERE total_count > 0
QUALIFY rank <= 100
