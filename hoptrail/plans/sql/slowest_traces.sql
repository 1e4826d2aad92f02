SELECT trace_type, topic,
    (row_number() OVER (PARTITION BY trace_type, topic ORDER BY duration_ms DESC, trace_id))::INTEGER AS rank_no,
    trace_id, partition_no, record_offset, correlation_id, client_id, duration_ms
FROM good_documents
WHERE duration_ms IS NOT NULL
QUALIFY rank_no <= 10
