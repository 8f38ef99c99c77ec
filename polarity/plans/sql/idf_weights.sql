-- Inverse document frequency of every vocabulary term.
SELECT term, doc_count,
       ln((CAST((SELECT count(*) FROM {{prepared_train}}) AS DOUBLE) + 1) / (doc_count + 1)) AS idf
FROM {{vocabulary}}
