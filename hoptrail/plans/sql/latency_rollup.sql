SELECT ['partition', 'topic', NULL, 'type'][grouping(topic, partition_no) + 1] AS level_name, trace_type, topic,
    partition_no, count(*) AS documents, count(duration_ms) AS timed, count(duration_ms) / count(*) AS coverage,
    min(duration_ms) AS min_ms, avg(duration_ms) AS avg_ms, max(duration_ms) AS max_ms
FROM good_documents
WHERE trace_type <> 'SEND'
GROUP BY trace_type, ROLLUP (topic, partition_no)
