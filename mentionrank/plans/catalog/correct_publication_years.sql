-- Each catalog book's display author and years.
WITH books AS ${build_catalog}
SELECT query, author, edition_year, listed_year, year FROM ${dated_books}
