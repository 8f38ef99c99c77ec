-- Rejected requests per channel and reason.
SELECT source, reason, count(*) AS n_requests FROM {{validated_requests}} WHERE NOT accepted GROUP BY source, reason
