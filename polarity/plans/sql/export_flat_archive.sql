-- Stored messages with text in the flat archive layout.
SELECT id, raw_data.text AS tweet_text, coalesce(raw_data.source, 'kafka') AS source, ingested_at
FROM messages WHERE raw_data.text IS NOT NULL
