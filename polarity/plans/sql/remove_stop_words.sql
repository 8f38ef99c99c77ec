-- Tokens without the default English stop words.
SELECT id, tokens, filtered, CAST(len(filtered) AS INTEGER) AS n_filtered FROM {{filtered_train}}
