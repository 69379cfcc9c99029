-- The rows of `books` with their display author and title, and the parts of the author's name.
WITH shown AS (
    SELECT *,
           regexp_replace(
               if(contains(author_text, ', '),
                  split_part(author_text, ', ', 2) || ' ' || split_part(author_text, ', ', 1), author_text),
               '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS author,
           regexp_replace(regexp_replace(title_short, '\(.*?\)', '', 'g'),
                          '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS shortened_title
    FROM books
),
split AS (SELECT *, regexp_extract_all(author, '[^\t-\r\x{85}\p{Z}]+') AS names FROM shown)
SELECT * EXCLUDE (names), names[1] AS first_name, coalesce(names[3], names[2]) AS surname_key FROM split
