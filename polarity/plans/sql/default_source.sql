-- Each request's channel with the default.
SELECT seq, source AS source_given, coalesce(source, 'api') AS source FROM {{requests}}
