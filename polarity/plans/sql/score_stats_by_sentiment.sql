-- Confidence statistics per stored-form sentiment.
SELECT canonical AS sentiment, count(*) AS n_results, avg(score) AS avg_score, min(score) AS min_score,
       max(score) AS max_score, count(*) FILTER (WHERE score = 0.0) AS n_zero_score
FROM {{valid_results}} GROUP BY canonical
