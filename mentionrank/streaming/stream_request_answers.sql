-- Each message's first successful reply within an hour.
SELECT message_id, m.run_id, stage, response_id, received_at AS answered_at
FROM (SELECT DISTINCT * FROM count_requests) m
LEFT JOIN (SELECT * FROM api_responses WHERE status = 200) r
    ON m.run_id = r.run_id AND m.request_url = r.request_url
   AND received_at BETWEEN sent_at AND sent_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (PARTITION BY message_id ORDER BY received_at, response_id) = 1
