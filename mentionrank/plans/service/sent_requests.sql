-- Each distinct request, when it was first sent, and whether any reply to it succeeded.
SELECT *, EXISTS (SELECT 1 FROM api_responses a
                  WHERE a.run_id = r.run_id AND a.request_url = r.request_url AND a.status = 200) AS answered
FROM (SELECT run_id, stage, request_url, min(sent_at) AS sent_at FROM count_requests GROUP BY ALL) r
