-- Stored messages per ingestion day with a valid result, and scored after the merge.
SELECT CAST(m.ingested_at AS DATE) AS day, count(*) AS n_messages,
       count(*) FILTER (WHERE m.id IN (SELECT id FROM {{valid_results}})) AS n_with_result,
       count(m.processed_data) AS n_scored,
       count(*) FILTER (WHERE m.id IN (SELECT id FROM {{valid_results}})) / count(*) AS coverage
FROM {{merged_messages}} m GROUP BY 1
