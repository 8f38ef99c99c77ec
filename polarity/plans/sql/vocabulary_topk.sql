-- The 5,000 most frequent eligible terms (ties at the cut by term).
SELECT term, total_count FROM {{vocabulary}}
