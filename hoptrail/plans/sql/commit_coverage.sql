SELECT c.trace_id, c.topic, c.partition_no, c.record_offset, c.group_id, m.trace_id AS commit_id,
    m.record_offset AS commit_offset, (m.us - c.us) // 1000 AS wait_ms
FROM placed_traces c
LEFT JOIN placed_traces m ON m.trace_type = 'COMMIT' AND m.record_offset >= c.record_offset AND m.us >= c.us
    AND m.group_id IS NOT DISTINCT FROM c.group_id AND m.topic = c.topic AND m.partition_no = c.partition_no
WHERE c.trace_type = 'CONSUME'
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY m.us, m.seq) = 1
