-- The week's count of each of the distinct `keys`.
SELECT query, 'https://api.social.example/2/posts/counts/recent?query=' || query AS request_url,
       TIMESTAMPTZ '2024-01-22 00:00:00Z' AS start_date, TIMESTAMPTZ '2024-01-29 00:00:00Z' AS end_date,
       count(post_id) AS total_count
FROM keys LEFT JOIN ${week_mentions_of_keys} USING (query)
GROUP BY query
