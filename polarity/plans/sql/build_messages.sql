-- Accepted requests in the stored message shape.
SELECT seq, {'text': text, 'source': coalesce(source, 'api')} AS raw_data,
       CAST(NULL AS STRUCT(sentiment VARCHAR, score DOUBLE)) AS processed_data,
       received_at AS ingested_at
FROM {{validated_requests}} WHERE accepted
