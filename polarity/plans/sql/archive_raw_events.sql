-- Every non-null raw payload archived as text with increasing ids.
SELECT row_number() OVER (ORDER BY published_at, partition_id, record_offset) AS id,
       partition_id, record_offset, {{payload_text}} AS tweet_text, 'kafka' AS source, published_at AS ingested_at
FROM raw_events WHERE value IS NOT NULL
