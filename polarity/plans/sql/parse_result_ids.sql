-- Result ids parsed as 64-bit message ids.
SELECT partition_id, record_offset, tweetId, id, id IS NOT NULL AS valid
FROM (SELECT *, {{parse_id:tweetId}} AS id FROM {{decoded_results}} WHERE is_object)
