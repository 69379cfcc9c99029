-- The catalog of the stored metadata and of what each intact manifest's crawl adds to it.
WITH runs AS (
    SELECT fetched_at AS added_at, CASE WHEN json_valid(body) THEN body ->> '$[0].id' END AS crawl
    FROM crawl_manifests
),
records AS (
    SELECT *, 0 AS scope, (TIMESTAMPTZ '-infinity', path, row_no) AS arrival FROM ${read_frame_snapshots}
    UNION ALL BY NAME
    SELECT *, 0 AS scope, (added_at, run_id, src_ord) AS arrival
    FROM runs JOIN (SELECT DISTINCT crawl, isbn FROM ${crawl_captures}) USING (crawl) JOIN raw_books USING (isbn)
),
keys AS MATERIALIZED ${catalog_of_records}
SELECT query, isbn, title_short, author_text, added_at, crawl, pack_no, pack_no // 10 AS batch_no
FROM keys LEFT JOIN ${packed_keys} USING (query)
