-- Pairs of keys that share as many words as the broad one has.
WITH key_words AS (
    SELECT query, len(words) AS size, unnest(words) AS word
    FROM (SELECT query, list_distinct(string_split(trim(query, '()'), '%20')) AS words FROM ${build_catalog})
)
SELECT b.query AS broad_query, n.query AS narrow_query, (n.size - b.size)::INTEGER AS extra_words
FROM key_words b JOIN key_words n ON b.word = n.word AND b.query <> n.query AND b.size <= n.size
GROUP BY b.query, n.query, b.size, n.size
HAVING count(*) = b.size
