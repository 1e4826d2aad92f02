SELECT seq, trace_id, trace_type, topic, partition_no, record_offset, correlation_id, client_id, group_id,
    trace_date, duration_ms
FROM enriched_traces
