-- Raw counts of each distinct training document over the vocabulary.
SELECT d.id, d.cleaned_text, u.term, count(*) AS count
FROM (SELECT DISTINCT id, cleaned_text, filtered FROM {{filtered_train}}) d,
     LATERAL unnest(d.filtered) AS u(term)
WHERE u.term IN (SELECT term FROM {{vocabulary}})
GROUP BY d.id, d.cleaned_text, u.term
