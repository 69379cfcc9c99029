-- The pack of each key of `keys`, filled one key at a time in order of `arrival`.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT query, length(query) AS size, row_number() OVER (ORDER BY arrival) AS key_no
    FROM keys
    WHERE length(query) < 512
),
walk(key_no, pack_no, filled) AS (
    SELECT key_no, 0::BIGINT, size FROM numbered WHERE key_no = 1
    UNION ALL
    SELECT n.key_no, pack_no + if(filled + 8 + size < 512, 0, 1), if(filled + 8 + size < 512, filled + 8 + size, size)
    FROM walk JOIN numbered n ON n.key_no = walk.key_no + 1
)
SELECT query, key_no, pack_no FROM numbered JOIN walk USING (key_no)
