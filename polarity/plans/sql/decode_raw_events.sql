-- Every raw record with its decoded fields.
SELECT partition_id, record_offset, published_at, tweetId, text, timestamp FROM {{decoded_raw}}
