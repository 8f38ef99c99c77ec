-- Cleaned hold-out texts also present in the training split.
SELECT t.cleaned_text, t.n AS n_train, v.n AS n_valid,
       (t.lo = t.hi AND v.lo = v.hi AND t.lo = v.lo) AS same_target
FROM (SELECT cleaned_text, count(*) AS n, min(target) AS lo, max(target) AS hi
      FROM {{prepared_train}} GROUP BY cleaned_text) t
JOIN (SELECT cleaned_text, count(*) AS n, min(target) AS lo, max(target) AS hi
      FROM {{prepared_valid}} GROUP BY cleaned_text) v USING (cleaned_text)
