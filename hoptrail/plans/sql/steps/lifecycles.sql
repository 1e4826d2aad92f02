-- Each subscribed message with what the traces say about it.
SELECT topic, partition_no, record_offset, correlation_id, ts,
    (
        SELECT min(us)
        FROM first_traces s
        WHERE s.trace_type = 'SEND' AND s.correlation_id = m.correlation_id AND abs(s.ts - m.ts) <= 300e6
    ) AS sent_us,
    acked_us, read_us, coalesce(consumes, 0) AS consumes, coalesce(reading_groups, 0) AS reading_groups,
    coalesce(committed_groups, 0) AS committed_groups
FROM stored_messages m
LEFT JOIN (
    SELECT topic, partition_no, record_offset, min(us) AS acked_us
    FROM placed_traces
    WHERE trace_type = 'ACK'
    GROUP BY ALL
) USING (topic, partition_no, record_offset)
LEFT JOIN (
    SELECT topic, partition_no, record_offset, min(us) AS read_us, count(*) AS consumes,
        count(DISTINCT [group_id]) AS reading_groups,
        count(DISTINCT [group_id]) FILTER (committed) AS committed_groups
    FROM (
        SELECT *,
            record_offset <= max(record_offset) FILTER (trace_type = 'COMMIT') OVER (
                PARTITION BY group_id, topic, partition_no
            ) AS committed
        FROM placed_traces
    )
    WHERE trace_type = 'CONSUME'
    GROUP BY ALL
) USING (topic, partition_no, record_offset)
WHERE subscribed
