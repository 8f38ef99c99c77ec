-- Hold-out rows with the training label index; unseen labels dropped.
SELECT v.id, v.target, i.label_idx
FROM {{prepared_valid}} v
JOIN (SELECT label, CAST(row_number() OVER (ORDER BY n_rows DESC, label ASC) - 1 AS INTEGER) AS label_idx
      FROM (SELECT target AS label, count(*) AS n_rows FROM {{prepared_train}} GROUP BY target)) i
  ON v.target = i.label
