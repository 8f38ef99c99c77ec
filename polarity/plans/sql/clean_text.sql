-- Every corpus row with its cleaned text.
SELECT id, text, {{clean_text}} AS cleaned_text FROM labeled_train
