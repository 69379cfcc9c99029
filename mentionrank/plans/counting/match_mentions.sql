-- All mentions of catalog books.
WITH keys AS ${build_catalog}
SELECT post_id, query, created_at FROM ${mentions_of_keys}
