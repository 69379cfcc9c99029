-- The unanswered requests of each run and stage.
SELECT run_id, stage, count(*) AS requests, count(*) FILTER (NOT answered) AS pending,
       min(sent_at) FILTER (NOT answered) AS oldest_pending_at, NOT bool_and(answered) AS alert
FROM ${sent_requests}
GROUP BY run_id, stage
