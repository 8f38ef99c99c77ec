-- Decoded results encoded again as JSON, null fields omitted.
SELECT partition_id, record_offset,
       CAST(json_merge_patch('{}', json_object('tweetId', tweetId, 'sentiment', sentiment, 'score', score)) AS VARCHAR) AS value
FROM {{decoded_results}} WHERE is_object
