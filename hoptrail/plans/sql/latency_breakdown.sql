SELECT topic, partition_no, record_offset, group_id, ack_ms, consume_ms, commit_ms, consume_ms - ack_ms AS wait_ms,
    consume_ms + commit_ms AS total_ms
FROM (
    SELECT topic, partition_no, record_offset, group_id,
        min(duration_ms) FILTER (trace_type = 'CONSUME') AS consume_ms,
        min(duration_ms) FILTER (trace_type = 'COMMIT') AS commit_ms
    FROM good_documents
    WHERE topic IS NOT NULL AND partition_no IS NOT NULL AND record_offset IS NOT NULL
    GROUP BY ALL
    HAVING bool_or(trace_type = 'CONSUME')
)
LEFT JOIN (
    SELECT topic, partition_no, record_offset, min(duration_ms) AS ack_ms
    FROM good_documents
    WHERE trace_type = 'ACK'
    GROUP BY ALL
) USING (topic, partition_no, record_offset)
