-- Raw records that cannot be scored, with the reason.
SELECT partition_id, record_offset, published_at,
       CASE WHEN value IS NULL THEN 'null_value' WHEN NOT is_object THEN 'not_json' ELSE 'no_text' END AS reason,
       value_text
FROM {{decoded_raw}} WHERE text IS NULL
