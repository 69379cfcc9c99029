-- The whole records in the catalog of stored and newly looked-up metadata, each with its pack.
WITH records AS (
    SELECT *, 0 AS scope, 'stored' AS origin, (0, path, row_no) AS arrival FROM ${read_frame_snapshots}
    UNION ALL BY NAME
    SELECT *, 0 AS scope, 'new' AS origin, (1, run_id, src_ord) AS arrival FROM ${enrich_isbns}
),
keys AS MATERIALIZED ${catalog_of_records}
SELECT * FROM keys LEFT JOIN ${packed_keys} USING (query)
