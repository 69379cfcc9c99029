-- All panels of the page.
SELECT 'books' AS panel, query AS label, rank AS position, mentions AS value FROM ${merge_live_counts}
UNION ALL SELECT 'authors', author, rank, mentions FROM ${mentions_by_author}
UNION ALL SELECT 'years', year::VARCHAR, (row_number() OVER (ORDER BY year))::INTEGER, mentions FROM ${mentions_by_year}
UNION ALL SELECT 'bands', band, (row_number() OVER (ORDER BY lo))::INTEGER, mentions FROM ${mentions_by_year_band}
UNION ALL SELECT 'tracked', 'books', 1, count(*) FROM ${build_catalog}
