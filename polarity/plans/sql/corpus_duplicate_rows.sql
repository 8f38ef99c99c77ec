-- Exactly repeated rows of the training file (nulls equal).
SELECT id, entity, sentiment, text, count(*) AS n_copies
FROM labeled_train GROUP BY id, entity, sentiment, text HAVING count(*) > 1
