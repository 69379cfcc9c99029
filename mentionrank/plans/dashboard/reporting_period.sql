-- The size of the catalog and the week before the newest stored file.
SELECT books, period_end - INTERVAL 168 HOUR AS period_start, period_end,
       strftime(period_end AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS run_stamp,
       format('{:,}', books) || ' books tracked, '
           || strftime(period_start AT TIME ZONE 'UTC', '%B %-d, %Y %H:%M:%S') || ' — '
           || strftime(period_end AT TIME ZONE 'UTC', '%B %-d, %Y %H:%M:%S') AS caption
FROM (SELECT count(*) AS books, (SELECT max(modified_at) FROM snapshot_files) AS period_end FROM ${build_catalog})
