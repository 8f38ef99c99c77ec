-- Every raw result label with its stored form and count.
SELECT sentiment AS raw_sentiment, {{canonical:sentiment}} AS sentiment, count(*) AS n_results
FROM {{decoded_results}} WHERE is_object GROUP BY sentiment
