-- The rows of `records` that have a title and authors, with their search text and key.
WITH named AS (
    SELECT *, split_part(title, ':', 1) AS title_short,
           regexp_replace(coalesce(array_to_string(authors, ' '), ''),
                          '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS author_text,
           string_split('a an the dr mr mrs prof msgr rev rt sr jr phd lcsw esq', ' ') AS stop_words
    FROM records
    WHERE title IS NOT NULL AND authors IS NOT NULL
),
stripped AS (
    -- The empty step between the two passes over the stop words removes the asides.
    SELECT *, list_reduce(
        [lower(title_short || ' ' || author_text)] || stop_words || [''] || stop_words,
        lambda s, w: CASE
            WHEN w = '' THEN regexp_replace(regexp_replace(s, '\(.*?\)', ' ', 'g'), '<.*?>', ' ', 'g')
            ELSE list_transform(
                list_transform([replace(s, ' ' || w || ' ', ' ')],
                               lambda t: if(ends_with(t, ' ' || w), left(t, -length(w) - 1), t)),
                lambda t: replace(if(starts_with(t, w || ' '), substr(t, length(w) + 2), t), '  ', ' '))[1]
        END) AS bare
    FROM named
),
worded AS (SELECT *, regexp_extract_all(bare, '[\p{L}\p{N}_]+') AS words FROM stripped)
SELECT * EXCLUDE (stop_words, bare),
       coalesce(array_to_string(words, ' '), '') AS search_text,
       '(' || coalesce(array_to_string(list_sort(words), '%20'), '') || ')' AS query
FROM worded
