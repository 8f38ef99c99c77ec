-- Training labels numbered by descending frequency, ties by label.
SELECT label, n_rows, CAST(row_number() OVER (ORDER BY n_rows DESC, label ASC) - 1 AS INTEGER) AS label_idx
FROM (SELECT target AS label, count(*) AS n_rows FROM {{prepared_train}} GROUP BY target)
