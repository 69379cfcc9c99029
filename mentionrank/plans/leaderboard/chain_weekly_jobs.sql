-- The top 100 by the week's posts, among the books of the catalog job's hundred busiest packs.
WITH tracked AS MATERIALIZED ${tracked_books},
hits AS MATERIALIZED (
    WITH keys AS (FROM tracked WHERE pack_no IS NOT NULL)
    SELECT post_id, query, pack_no FROM ${week_mentions_of_keys} JOIN keys USING (query)
),
kept AS (
    SELECT pack_no, count(DISTINCT post_id) AS pack_count
    FROM hits GROUP BY pack_no ORDER BY pack_count DESC, pack_no LIMIT 100
),
books AS (
    SELECT '' AS run_id, query, isbn, title_short, author_text, date_published, count(post_id) AS total_count
    FROM tracked JOIN kept USING (pack_no) LEFT JOIN hits USING (query, pack_no)
    GROUP BY ALL
)
SELECT board.* EXCLUDE (run_id), origin, pack_no, pack_count
FROM ${ranked_books} board JOIN tracked ON board.query = tracked.query JOIN kept USING (pack_no)
