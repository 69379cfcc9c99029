-- The 25 leaderboard books with the lowest seeded digest.
SELECT query, (row_number() OVER (ORDER BY md5('42' || query), query))::INTEGER AS sample_no,
       trim(query, '()') || '%20%2Dis%3Aretweet%20%2Dis%3Areply%20lang%3Aen' AS search_query
FROM ${weekly_leaderboard}
QUALIFY sample_no <= 25
