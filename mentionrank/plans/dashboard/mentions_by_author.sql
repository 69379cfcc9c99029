-- Authors by live mentions, in pages.
WITH totals AS (
    SELECT author, sum(mentions)::BIGINT AS mentions, greatest(1, count(*) OVER () // 15) AS pages
    FROM ${merge_live_counts}
    GROUP BY author
)
SELECT author, mentions, (row_number() OVER ranking)::INTEGER AS rank, (ntile(pages) OVER ranking)::INTEGER AS page
FROM totals
WINDOW ranking AS (ORDER BY mentions DESC, author)
