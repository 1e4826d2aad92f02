SELECT (row_number() OVER (ORDER BY us, trace_id))::INTEGER AS hit, trace_id, trace_type, topic, partition_no,
    record_offset, correlation_id, client_id, group_id, trace_date, duration_ms
FROM good_documents
WHERE trace_type = 'ACK'
QUALIFY hit <= 10
