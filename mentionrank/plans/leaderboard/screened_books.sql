-- The counted `books` that may be ranked.
SELECT *, total_count AS mentions
FROM ${dated_books} b
WHERE total_count IS NOT NULL AND year IS NOT NULL AND shortened_title <> 'It'
  AND NOT EXISTS (SELECT 1 FROM blocked_authors
                  WHERE regexp_matches(b.author, replace(regexp_escape(pattern), '\.', '.')))
