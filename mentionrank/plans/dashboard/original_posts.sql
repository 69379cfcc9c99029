-- Original English posts with their authors' usernames.
SELECT DISTINCT post_id, text, created_at, author_id, username
FROM posts LEFT JOIN accounts USING (author_id)
WHERE lang = 'en' AND NOT is_retweet AND NOT is_reply
