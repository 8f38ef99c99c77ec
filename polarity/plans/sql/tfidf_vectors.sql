-- TF-IDF weight of each distinct training document and vocabulary term.
SELECT d.id, d.cleaned_text, u.term,
       count(*) * ln((CAST((SELECT count(*) FROM {{prepared_train}}) AS DOUBLE) + 1) / (any_value(v.doc_count) + 1)) AS weight
FROM (SELECT DISTINCT id, cleaned_text, filtered FROM {{filtered_train}}) d,
     LATERAL unnest(d.filtered) AS u(term)
JOIN {{vocabulary}} v ON v.term = u.term
GROUP BY d.id, d.cleaned_text, u.term
