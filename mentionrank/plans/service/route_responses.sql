-- Each reply's route, by its status alone.
SELECT response_id, kind, request_url,
       CASE status WHEN 200 THEN 'ok' WHEN 429 THEN 'retry' ELSE 'error' END AS route,
       CASE status WHEN 429 THEN received_at + INTERVAL 60 SECOND END AS retry_at
FROM api_responses
