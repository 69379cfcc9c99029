-- The newest original post of the first 13 sampled books that have one.
WITH keys AS MATERIALIZED ${sample_search_requests},
hits AS (
    SELECT query, sample_no, o.*
    FROM keys JOIN ${mentions_of_keys} USING (query) JOIN ${original_posts} o USING (post_id)
    WHERE o.created_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query ORDER BY o.created_at DESC, post_id DESC) = 1
    ORDER BY sample_no
    LIMIT 13
)
SELECT query, (row_number() OVER (ORDER BY created_at DESC, sample_no))::INTEGER AS position,
       post_id, text, created_at, author_id, username
FROM hits
