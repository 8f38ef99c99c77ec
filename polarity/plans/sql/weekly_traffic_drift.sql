-- Distance between each week's live terms and the training terms.
WITH live AS (
  SELECT CAST(date_trunc('week', published_at) AS DATE) AS week_start, {{clean_text}} AS cleaned
  FROM {{decoded_raw}} WHERE text IS NOT NULL
), terms AS (
  SELECT week_start, term, count(*) AS n FROM (
    SELECT week_start, unnest(list_filter({{tokens:cleaned}}, lambda w: NOT list_contains({{stop_words}}, w))) AS term
    FROM live) GROUP BY ALL
), known AS (
  SELECT term, count(*) / sum(count(*)) OVER () AS share FROM (SELECT unnest(filtered) AS term FROM {{filtered_train}})
  GROUP BY term
), weeks AS (SELECT week_start, count(*) AS n_texts FROM live GROUP BY week_start),
sums AS (SELECT week_start, sum(n) AS n_tokens FROM terms GROUP BY week_start),
pairs AS (
  SELECT s.week_start, t.n / n_tokens AS own, k.share AS trained
  FROM sums s JOIN terms t ON s.week_start = t.week_start LEFT JOIN known k ON k.term = t.term
  UNION ALL
  SELECT s.week_start, NULL, k.share FROM sums s, known k
  WHERE NOT EXISTS (SELECT 1 FROM terms t WHERE t.week_start = s.week_start AND t.term = k.term)
)
SELECT w.week_start, n_texts, CAST(coalesce(any_value(n_tokens), 0) AS BIGINT) AS n_tokens,
       CASE WHEN EXISTS (SELECT 1 FROM known) THEN sum(CASE WHEN trained IS NULL THEN own ELSE 0 END) END AS unseen_share,
       CASE WHEN EXISTS (SELECT 1 FROM known) THEN sum(abs(coalesce(own, 0) - coalesce(trained, 0))) / 2 END AS drift
FROM weeks w LEFT JOIN sums s ON w.week_start = s.week_start LEFT JOIN pairs p ON p.week_start = w.week_start
GROUP BY w.week_start, n_texts
