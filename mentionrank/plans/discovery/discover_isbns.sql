-- The ISBNs of the crawl that the last intact manifest lists first.
WITH listed AS (
    SELECT fetched_at, CASE WHEN json_valid(body) THEN body ->> '$[0].id' END AS crawl
    FROM crawl_manifests
)
SELECT DISTINCT isbn, crawl
FROM ${crawl_captures}
WHERE isbn IS NOT NULL
  AND crawl = (SELECT crawl FROM listed WHERE crawl IS NOT NULL ORDER BY fetched_at DESC LIMIT 1)
