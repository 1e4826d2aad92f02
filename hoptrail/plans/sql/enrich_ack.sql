SELECT seq, partner_seq AS send_seq, trace_id, topic, partition_no, record_offset, correlation_id, client_id,
    trace_date, duration_ms
FROM enriched_traces
WHERE trace_type = 'ACK'
