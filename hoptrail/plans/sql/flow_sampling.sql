SELECT *
FROM trace_index
WHERE left(sha256(correlation_id), 2) < '1a'
