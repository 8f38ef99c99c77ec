-- Raw events again for messages with text still unscored after the merge.
SELECT tweetId, text, timestamp,
       CAST(json_merge_patch('{}', json_object('tweetId', tweetId, 'text', text, 'timestamp', timestamp)) AS VARCHAR) AS value
FROM (SELECT CAST(id AS VARCHAR) AS tweetId, raw_data.text AS text, {{epoch_seconds:ingested_at}} AS timestamp
      FROM {{merged_messages}} WHERE processed_data IS NULL AND raw_data.text IS NOT NULL)
