-- The leaderboard by band of years, as of 2024.
SELECT lo || ' - ' || hi AS band, lo, hi, coalesce(sum(mentions), 0)::BIGINT AS mentions
FROM (VALUES (-10000, 1900), (1900, 1925), (1925, 1950), (1950, 1975), (1975, 2000), (2000, 2024)) bands(lo, hi)
LEFT JOIN ${weekly_leaderboard} ON lo < year AND year <= hi
GROUP BY lo, hi
