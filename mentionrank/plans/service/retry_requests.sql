-- What to do with each unanswered request.
WITH tried AS (
    SELECT run_id, stage, request_url, sent_at, count(response_id) AS attempts,
           first(status ORDER BY received_at DESC, response_id DESC) AS last_status
    FROM ${sent_requests} LEFT JOIN api_responses USING (run_id, request_url)
    WHERE NOT answered
    GROUP BY ALL
),
decided AS (SELECT *, if(attempts = 0 OR last_status = 429, 'retry', 'dead_letter') AS action FROM tried),
queued AS (
    SELECT *, CASE action WHEN 'retry' THEN
              row_number() OVER (PARTITION BY run_id, stage, action ORDER BY sent_at, request_url) - 1 END AS place
    FROM decided
)
SELECT run_id, stage, request_url, attempts, last_status, action,
       place // 10 AS batch_no, (place % 10)::INTEGER AS batch_pos
FROM queued
