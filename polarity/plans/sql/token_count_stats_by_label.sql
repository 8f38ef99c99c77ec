-- Token counts per prepared label, before and after stop-word removal.
SELECT target, count(*) AS n_rows,
       avg(len(tokens)) AS avg_tokens, CAST(max(len(tokens)) AS INTEGER) AS max_tokens,
       avg(len(filtered)) AS avg_filtered, CAST(max(len(filtered)) AS INTEGER) AS max_filtered
FROM {{filtered_train}} GROUP BY target
