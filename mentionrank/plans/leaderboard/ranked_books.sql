-- The top 100 of each `run_id` of the counted `books`.
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY mentions DESC, query))::INTEGER AS rank,
       shortened_title, author, year, mentions, query, isbn
FROM ${best_editions}
QUALIFY rank <= 100
