-- The week's count of every catalog book.
WITH keys AS MATERIALIZED ${build_catalog}
SELECT * FROM ${week_counts_of_keys}
