-- One book per element of each successful bulk lookup reply.
WITH arrays AS (
    SELECT response_id, received_at, json_extract(try_cast(body AS JSON), '$.data[*]') AS data
    FROM api_responses
    WHERE kind = 'metadata' AND status = 200
),
elements AS (
    SELECT response_id, (generate_subscripts(data, 1) - 1)::INTEGER AS pos, received_at, unnest(data) AS book
    FROM arrays
)
SELECT * FROM ${typed_books}
