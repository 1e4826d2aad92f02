WITH numbered AS (
    SELECT *,
        row_number() OVER (
            PARTITION BY topic, partition_no, record_offset, group_id, trace_type
            ORDER BY us, seq
        ) AS n
    FROM placed_traces
    WHERE record_offset >= 0
)
SELECT m.trace_id, m.topic, m.partition_no, m.record_offset, m.group_id, m.n AS pair_no, c.trace_id AS consume_id,
    (m.us - c.us) // 1000 AS duration_ms
FROM numbered m
LEFT JOIN numbered c ON c.trace_type = 'CONSUME' AND c.n = m.n AND c.record_offset = m.record_offset
    AND c.group_id IS NOT DISTINCT FROM m.group_id AND c.topic = m.topic AND c.partition_no = m.partition_no
WHERE m.trace_type = 'COMMIT'
