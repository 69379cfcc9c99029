-- The first post of each successful search reply.
WITH hits AS (
    SELECT response_id, json_extract(reply, '$.data[0]') AS post, json_extract(reply, '$.includes.users[*]') AS users
    FROM (SELECT *, try_cast(body AS JSON) AS reply FROM api_responses WHERE kind = 'search' AND status = 200)
    WHERE json_array_length(reply, '$.data') > 0
)
SELECT response_id, post ->> '$.id' AS post_id, post ->> '$.text' AS text,
       try_cast(post ->> '$.created_at' AS TIMESTAMPTZ) AS created_at, post ->> '$.author_id' AS author_id,
       list_filter(users, lambda u: (u ->> '$.id') = (post ->> '$.author_id'))[-1] ->> '$.username' AS username
FROM hits
