-- Each post once, with its verdict.
SELECT DISTINCT post_id,
       CASE WHEN created_at IS NULL THEN 'no_time'
            WHEN regexp_matches(text, '[^\t-\r\x{85}\p{Z}]') THEN 'ok'
            ELSE 'no_text' END AS verdict,
       (created_at AT TIME ZONE 'UTC')::DATE AS post_day,
       (epoch_us(received_at) - epoch_us(created_at)) // 1000 AS delay_ms
FROM posts
