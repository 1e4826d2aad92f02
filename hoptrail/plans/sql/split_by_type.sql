SELECT seq, lower(trace_type) AS branch, trace_id, topic, partition_no, record_offset, correlation_id, trace_date
FROM traces
WHERE trace_type IN ('SEND', 'ACK', 'CONSUME')
