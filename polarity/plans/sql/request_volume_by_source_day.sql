-- Accepted and rejected requests per day and channel.
SELECT CAST(received_at AS DATE) AS day, coalesce(source, 'api') AS source,
       count(*) FILTER (WHERE accepted) AS accepted, count(*) FILTER (WHERE NOT accepted) AS rejected
FROM {{validated_requests}} GROUP BY 1, 2
