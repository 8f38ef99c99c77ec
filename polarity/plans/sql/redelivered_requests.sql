-- Log rows delivered more than once under one seq.
SELECT seq, count(*) AS n_copies FROM post_requests GROUP BY seq HAVING count(*) > 1
