SELECT g.*, max(m.record_offset) AS end_offset,
    count(m.ts) FILTER (committed_offset IS NULL OR m.record_offset > committed_offset) AS lag_messages,
    make_timestamp(
        min(m.ts) FILTER (committed_offset IS NULL OR m.record_offset > committed_offset)
    ) AS oldest_waiting_ts
FROM (
    SELECT group_id, topic, partition_no, max(record_offset) FILTER (trace_type = 'CONSUME') AS consumed_offset,
        last(record_offset ORDER BY us, seq) FILTER (
            trace_type = 'COMMIT' AND record_offset >= 0
        ) AS committed_offset
    FROM placed_traces
    WHERE trace_type IN ('CONSUME', 'COMMIT')
    GROUP BY ALL
) g
LEFT JOIN stored_messages m ON m.topic = g.topic AND m.partition_no = g.partition_no
GROUP BY ALL
