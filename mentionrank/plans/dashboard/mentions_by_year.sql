-- The leaderboard by year of publication.
SELECT year, count(*) AS books, sum(mentions)::BIGINT AS mentions FROM ${weekly_leaderboard} GROUP BY year
