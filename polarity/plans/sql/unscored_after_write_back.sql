-- Stored messages still without a result after the merge.
SELECT id, ingested_at, raw_data.text IS NOT NULL AS has_text FROM {{merged_messages}} WHERE processed_data IS NULL
