-- The 20 most frequent non-empty terms per prepared label.
SELECT target, term, n_occurrences, CAST(term_rank AS INTEGER) AS term_rank
FROM (SELECT target, term, n_occurrences,
             row_number() OVER (PARTITION BY target ORDER BY n_occurrences DESC, term ASC) AS term_rank
      FROM (SELECT target, u.term, count(*) AS n_occurrences
            FROM {{filtered_train}} f, LATERAL unnest(f.filtered) AS u(term)
            WHERE u.term <> '' GROUP BY target, u.term))
WHERE term_rank <= 20
