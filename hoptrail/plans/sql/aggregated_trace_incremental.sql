SELECT trace_id, trace_type, topic, partition_no, record_offset, correlation_id, client_id, group_id, trace_date,
    duration_ms
FROM enriched_traces
QUALIFY row_number() OVER (
    PARTITION BY trace_id
    ORDER BY seq DESC, pair_us DESC, partner_seq DESC, topic DESC, partition_no DESC, record_offset DESC
) = 1
