-- Raw events delivered more than once.
SELECT tweetId, timestamp, count(*) AS n_deliveries, min(published_at) AS first_published, max(published_at) AS last_published
FROM {{decoded_raw}} WHERE tweetId IS NOT NULL GROUP BY tweetId, text, timestamp HAVING count(*) > 1
