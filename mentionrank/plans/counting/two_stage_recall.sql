-- What keeping 10, 100 or 1,000 packs costs and finds.
WITH keys AS ${queued_keys},
packs AS (
    SELECT *, row_number() OVER (ORDER BY pack_count DESC, message_id) AS rank FROM ${count_pack_mentions}
),
opened AS (SELECT rank, query FROM packs JOIN keys USING (message_id) WHERE pack_count > 0),
true_top AS (SELECT query FROM ${week_mentions_of_keys} GROUP BY query ORDER BY count(*) DESC, query LIMIT 100),
figures AS (
    SELECT cut_off,
           (SELECT count(*) FROM packs WHERE pack_count > 0 AND rank <= cut_off) AS kept_packs,
           (SELECT count(*) FROM packs) + (SELECT count(DISTINCT query) FROM opened WHERE rank <= cut_off) AS requests,
           (SELECT count(*) FROM true_top) AS true_books,
           (SELECT count(DISTINCT query) FROM opened JOIN true_top USING (query) WHERE rank <= cut_off) AS found_books
    FROM (VALUES (10), (100), (1000)) cut_offs(cut_off)
)
SELECT *, found_books / nullif(true_books, 0) AS recall FROM figures
