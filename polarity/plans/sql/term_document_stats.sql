-- Occurrences and documents per term for terms in at least five documents.
SELECT term, count(*) AS total_count, count(DISTINCT doc) AS doc_count
FROM (SELECT row_number() OVER () AS doc, filtered FROM {{filtered_train}}) d,
     LATERAL unnest(d.filtered) AS u(term)
GROUP BY term HAVING count(DISTINCT doc) >= 5
