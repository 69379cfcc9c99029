-- The newest run's single-book requests, continued from their watermarks.
SELECT request_url, end_date AS watermark,
       request_url || '&start_time='
           || replace(strftime(end_date AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ'), ':', '%3A') AS resume_url
FROM ${publish_latest_counts}
WHERE request_url IN (SELECT request_url FROM count_requests
                      WHERE stage = 'book' AND run_id = (SELECT max(run_id) FROM count_requests))
