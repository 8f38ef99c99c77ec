-- Every stored message flattened.
SELECT id, raw_data.text AS text, raw_data.source AS source,
       processed_data.sentiment AS sentiment, processed_data.score AS score, ingested_at
FROM messages
