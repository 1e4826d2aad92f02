SELECT *,
    (
        SELECT count(*)
        FROM stored_messages m
        WHERE m.topic = g.topic AND m.partition_no = g.partition_no
            AND m.record_offset BETWEEN from_offset AND to_offset
    ) AS stored_messages,
    EXISTS (
        FROM placed_traces c
        WHERE c.trace_type = 'COMMIT' AND c.record_offset >= to_offset
            AND c.group_id IS NOT DISTINCT FROM g.group_id AND c.topic = g.topic AND c.partition_no = g.partition_no
    ) AS committed_past
FROM (
    SELECT group_id, topic, partition_no,
        lag(record_offset) OVER (
            PARTITION BY group_id, topic, partition_no
            ORDER BY record_offset
        ) + 1 AS from_offset,
        record_offset - 1 AS to_offset
    FROM (
        SELECT DISTINCT group_id, topic, partition_no, record_offset
        FROM placed_traces
        WHERE trace_type = 'CONSUME' AND record_offset >= 0
    )
    QUALIFY from_offset <= to_offset
) g
