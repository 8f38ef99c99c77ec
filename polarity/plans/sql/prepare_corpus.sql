-- Prepared training rows: complete rows only, Irrelevant merged into Neutral, text cleaned.
SELECT id, entity, target, cleaned_text FROM {{prepared_train}}
