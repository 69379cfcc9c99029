-- The newest counts with their books, in order of mentions.
SELECT query, row_number() OVER (ORDER BY total_count DESC NULLS LAST, query) AS position,
       request_url, total_count, isbn, title, title_short, author_text, date_published
FROM ${publish_latest_counts} JOIN ${build_catalog} USING (query)
