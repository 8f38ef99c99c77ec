-- Accepted requests stored with new ids, with their event time.
SELECT seq, (SELECT coalesce(max(id), 0) FROM messages) + row_number() OVER (ORDER BY received_at, seq) AS id,
       text, coalesce(source, 'api') AS source, received_at AS ingested_at,
       {{epoch_seconds:received_at}} AS event_timestamp
FROM {{validated_requests}} WHERE accepted
