-- Share of each prepared training label per entity.
SELECT entity, target, n_rows, n_rows / sum(n_rows) OVER (PARTITION BY entity) AS share
FROM (SELECT entity, target, count(*) AS n_rows FROM {{prepared_train}} GROUP BY entity, target)
