-- The newest complete reading of each request's time buckets.
SELECT b.request_url, start_date, end_date, post_count, response_id
FROM ${parse_count_responses} b JOIN api_responses USING (response_id)
WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND post_count IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY b.request_url, start_date
                           ORDER BY received_at DESC, response_id DESC, pos DESC) = 1
