SELECT
    json_merge_patch(
        '{}', {'topic': topic, 'partition': partition_no, 'offset': record_offset}::JSON
    )::VARCHAR AS record_key,
    seq, trace_id, trace_type
FROM (
    SELECT topic, partition_no, record_offset, seq, trace_id, trace_type
    FROM send_pairs
    UNION ALL
    SELECT topic, partition_no, record_offset, seq, trace_id, trace_type
    FROM good_traces
    WHERE trace_type = 'CONSUME'
)
