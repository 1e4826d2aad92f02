SELECT trace_id, trace_type, topic, partition_no, record_offset, correlation_id, client_id, group_id, trace_date,
    duration_ms
FROM (SELECT * FROM aggregated_records WHERE trace_id IS NOT NULL UNION ALL BY NAME SELECT * FROM trace_index)
QUALIFY row_number() OVER (PARTITION BY trace_id ORDER BY seq DESC NULLS LAST) = 1
