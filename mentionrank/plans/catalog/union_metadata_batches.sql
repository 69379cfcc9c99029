-- The distinct records of all three sources.
SELECT publisher, title, pages, date_published, authors, isbn, image, binding, count(*) AS copies
FROM (
    SELECT * FROM raw_books
    UNION ALL BY NAME SELECT * FROM ${read_frame_snapshots}
    UNION ALL BY NAME SELECT * FROM ${parse_metadata_responses}
)
GROUP BY ALL
