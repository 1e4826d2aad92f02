SELECT (row_number() OVER (ORDER BY us, trace_id, seq))::INTEGER AS hit, seq, trace_id, trace_type, topic,
    partition_no, record_offset, correlation_id, client_id, group_id, trace_date
FROM good_traces
WHERE trace_type = 'CONSUME' AND partition_no = 1
QUALIFY hit <= 10
