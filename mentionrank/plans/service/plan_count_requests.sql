-- One request per pack of catalog keys.
WITH keys AS (SELECT query, (run_id, src_ord) AS arrival FROM ${build_catalog})
SELECT pack_no,
       'https://api.social.example/2/posts/counts/recent?query='
           || string_agg(query, '%20OR%20' ORDER BY key_no) AS request_url,
       count(*)::INTEGER AS books, pack_no // 10 AS batch_no, (pack_no % 10)::INTEGER AS batch_pos
FROM ${packed_keys}
GROUP BY pack_no
