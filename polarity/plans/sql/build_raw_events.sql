-- The raw event of every stored message.
SELECT tweetId, text, timestamp,
       CAST(json_merge_patch('{}', json_object('tweetId', tweetId, 'text', text, 'timestamp', timestamp)) AS VARCHAR) AS value
FROM (SELECT CAST(id AS VARCHAR) AS tweetId, raw_data.text AS text,
             {{epoch_seconds:ingested_at}} AS timestamp FROM messages)
