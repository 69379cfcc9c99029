-- One request per key of each pack message.
WITH packs AS (
    SELECT DISTINCT message_id, run_id, left(request_url, strpos(request_url, '=')) AS endpoint,
           list_filter(string_split(substr(request_url, strpos(request_url, '=') + 1), '%20OR%20'),
                       lambda piece: piece <> '') AS pieces
    FROM count_requests
    WHERE stage = 'pack' AND contains(request_url, '=')
)
SELECT message_id, (generate_subscripts(pieces, 1) - 1)::INTEGER AS pos, run_id,
       unnest(pieces) AS query, endpoint || unnest(pieces) AS request_url
FROM packs
