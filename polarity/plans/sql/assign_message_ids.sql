-- New ids continuing the store's ids in arrival order.
SELECT seq, received_at,
       (SELECT coalesce(max(id), 0) FROM messages) + row_number() OVER (ORDER BY received_at, seq) AS id
FROM {{validated_requests}} WHERE accepted
