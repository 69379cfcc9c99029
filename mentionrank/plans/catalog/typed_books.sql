-- The rows of `elements`, with the book columns read from the JSON in `book`.
SELECT * EXCLUDE (book),
       book ->> '$.publisher' AS publisher,
       book ->> '$.title' AS title,
       CASE WHEN json_type(book, '$.pages') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(book ->> '$.pages' AS INTEGER) END AS pages,
       book ->> '$.date_published' AS date_published,
       CASE WHEN json_type(book, '$.authors') = 'ARRAY' THEN book ->> '$.authors[*]' END AS authors,
       book ->> '$.isbn' AS isbn,
       book ->> '$.image' AS image,
       book ->> '$.binding' AS binding
FROM elements
