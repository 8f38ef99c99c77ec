-- Tokens of prepared training rows as the tokenizer splits them.
SELECT id, cleaned_text, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM {{filtered_train}}
