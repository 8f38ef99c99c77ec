-- Label counts per split before and after preparation.
SELECT split, sentiment, count(*) AS n_rows,
       count(*) FILTER (WHERE text IS NOT NULL AND sentiment IS NOT NULL) AS n_prepared,
       CASE WHEN sentiment = 'Irrelevant' THEN 'Neutral' ELSE sentiment END AS target
FROM (SELECT 'train' AS split, sentiment, text FROM labeled_train
      UNION ALL SELECT 'valid', sentiment, text FROM labeled_valid)
GROUP BY split, sentiment
