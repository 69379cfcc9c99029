-- The distinct buckets of each request's latest reply that has any.
WITH latest AS (
    SELECT DISTINCT b.run_id, b.request_url, response_id, start_date, end_date, post_count
    FROM ${parse_count_responses} b JOIN api_responses USING (response_id)
    QUALIFY rank() OVER (PARTITION BY b.run_id, b.request_url ORDER BY received_at DESC, response_id DESC) = 1
)
SELECT run_id, request_url, response_id, count(*) AS buckets, min(start_date) AS start_date,
       max(end_date) AS end_date, coalesce(sum(post_count), 0)::BIGINT AS total_count
FROM latest
GROUP BY run_id, request_url, response_id
