-- All ranked and unranked candidates by decade of publication.
SELECT (floor(year / 10) * 10)::INTEGER AS decade, count(*) AS books,
       count(*) FILTER (b.mentions > 0) AS mentioned_books, sum(b.mentions)::BIGINT AS mentions,
       sum(b.mentions) / nullif(sum(sum(b.mentions)) OVER (), 0) AS share,
       first(query ORDER BY b.mentions DESC, query) AS top_query
FROM ${merge_editions} b
GROUP BY decade
