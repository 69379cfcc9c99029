-- The buckets on all readable lines of each successful count reply.
WITH lines AS (
    SELECT response_id, run_id, request_url,
           generate_subscripts(string_split(body, chr(10)), 1) AS line_no,
           regexp_replace(unnest(string_split(body, chr(10))),
                          '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS line
    FROM api_responses
    WHERE kind = 'counts' AND status = 200
),
arrays AS (SELECT *, json_extract(try_cast(line AS JSON), '$.data[*]') AS data FROM lines),
elements AS (
    SELECT * EXCLUDE (line, data), generate_subscripts(data, 1) AS place, unnest(data) AS bucket FROM arrays
)
SELECT response_id, (row_number() OVER (PARTITION BY response_id ORDER BY line_no, place) - 1)::INTEGER AS pos,
       run_id, request_url,
       try_cast(bucket ->> '$.start' AS TIMESTAMPTZ) AS start_date,
       try_cast(bucket ->> '$.end' AS TIMESTAMPTZ) AS end_date,
       CASE WHEN json_type(bucket, '$.tweet_count') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(bucket ->> '$.tweet_count' AS BIGINT) END AS post_count
FROM elements
