-- Share of filtered tokens per split found in the vocabulary.
SELECT split, sum(n_tok) AS n_tokens, sum(n_cov) AS n_covered,
       CAST(sum(n_cov) AS DOUBLE) / sum(n_tok) AS coverage,
       count(*) FILTER (WHERE n_cov = 0) AS n_rows_without_term
FROM (SELECT d.split, d.doc, any_value(d.n_tok) AS n_tok, count(v.term) AS n_cov
      FROM (SELECT split, row_number() OVER () AS doc, filtered, len(filtered) AS n_tok
            FROM (SELECT 'train' AS split, filtered FROM {{filtered_train}}
                  UNION ALL SELECT 'valid', filtered FROM {{filtered_valid}})) d
      LEFT JOIN LATERAL unnest(d.filtered) AS u(term) ON true
      LEFT JOIN {{vocabulary}} v ON v.term = u.term
      GROUP BY d.split, d.doc)
GROUP BY split
