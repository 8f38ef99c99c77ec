-- The store after appending the accepted requests.
SELECT id, raw_data, processed_data, ingested_at FROM messages
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM messages) + row_number() OVER (ORDER BY received_at, seq) AS id,
       {'text': text, 'source': coalesce(source, 'api')} AS raw_data,
       CAST(NULL AS STRUCT(sentiment VARCHAR, score DOUBLE)) AS processed_data,
       received_at AS ingested_at
FROM {{validated_requests}} WHERE accepted
