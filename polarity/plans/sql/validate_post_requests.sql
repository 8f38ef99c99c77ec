-- Accept or reject each request once.
SELECT seq, accepted, reason FROM {{validated_requests}}
