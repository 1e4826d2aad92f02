-- The reads in the enriched index whose latency is known.
SELECT *
FROM good_documents
WHERE trace_type = 'CONSUME' AND duration_ms IS NOT NULL
