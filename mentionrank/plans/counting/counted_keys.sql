-- Every key that the service ever counted.
SELECT DISTINCT regexp_extract(request_url, '(?s)=(.*)', 1) AS query FROM book_counts
