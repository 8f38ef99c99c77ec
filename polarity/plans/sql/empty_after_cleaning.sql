-- Prepared training rows left with no word.
SELECT id, text, cleaned_text, filtered FROM {{filtered_train}}
WHERE len(list_filter(filtered, lambda w: w <> '')) = 0
