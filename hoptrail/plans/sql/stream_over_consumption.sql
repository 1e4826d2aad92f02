SELECT trace_id, topic, partition_no, record_offset, group_id, client_id, row_number() OVER w AS read_no,
    first_value(trace_id) OVER w AS first_trace_id, (us - first_value(us) OVER w) // 1000 AS since_first_ms
FROM first_logged_traces
WHERE trace_type = 'CONSUME' AND topic IS NOT NULL AND partition_no IS NOT NULL AND record_offset IS NOT NULL
WINDOW w AS (PARTITION BY topic, partition_no, record_offset, group_id ORDER BY seq)
QUALIFY read_no > 1
