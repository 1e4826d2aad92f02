SELECT *, if(consumed_offset < committed_offset, 0, consumed_offset - committed_offset) AS uncommitted
FROM (
    SELECT group_id, topic, partition_no,
        last(record_offset ORDER BY us, seq) FILTER (trace_type = 'CONSUME') AS consumed_offset,
        make_timestamp(max(us) FILTER (trace_type = 'CONSUME')) AS consumed_at,
        last(record_offset ORDER BY us, seq) FILTER (trace_type = 'COMMIT') AS committed_offset,
        make_timestamp(max(us) FILTER (trace_type = 'COMMIT')) AS committed_at
    FROM logged_traces
    WHERE trace_type IN ('CONSUME', 'COMMIT') AND topic IS NOT NULL AND partition_no IS NOT NULL
        AND record_offset >= 0
    GROUP BY ALL
)
