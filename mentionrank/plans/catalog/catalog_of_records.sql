-- The catalog of each `scope` of `records`: per usable key, the first complete record by `arrival`.
SELECT *
FROM (
    SELECT *
    FROM ${keyed_records}
    WHERE pages IS NOT NULL AND date_published IS NOT NULL AND author_text <> ''
      AND len(list_distinct(words)) >= 3
      AND list_distinct(map_values(list_histogram(words))) <> [2]
    QUALIFY row_number() OVER (PARTITION BY scope, query ORDER BY arrival) = 1
)
WHERE list_sort(list_distinct(words))
   <> list_sort(list_distinct(string_split(regexp_replace(lower(author_text), '[,.]', '', 'g'), ' ')))
