SELECT seq, trace_id, trace_type, topic, partition_no, record_offset, correlation_id, client_id, group_id,
    trace_date, duration_ms,
    if(trace_id IS NULL, NULL, row_number() OVER (PARTITION BY trace_id ORDER BY seq)) AS version_no,
    if(trace_id IS NULL, NULL, seq = max(seq) OVER (PARTITION BY trace_id)) AS is_latest
FROM aggregated_records
