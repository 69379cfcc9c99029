-- The newest run's books that may be ranked.
WITH books AS ${join_counts_to_books}
SELECT query, shortened_title, author, year, mentions FROM ${screened_books}
