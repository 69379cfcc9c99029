-- The newest run's candidates, one edition per book.
WITH books AS (SELECT *, '' AS run_id FROM ${join_counts_to_books})
SELECT query, shortened_title, author, year, mentions, first_name, surname_key FROM ${best_editions}
