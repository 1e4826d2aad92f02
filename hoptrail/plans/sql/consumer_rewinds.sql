SELECT trace_id, group_id, topic, partition_no, make_timestamp(us) AS rewound_at,
    lag(record_offset) OVER w AS from_offset, record_offset AS to_offset,
    lag(record_offset) OVER w - record_offset + 1 AS depth, (us - lag(us) OVER w) // 1000 AS pause_ms,
    client_id IS DISTINCT FROM lag(client_id) OVER w AS client_changed
FROM placed_traces
WHERE trace_type = 'CONSUME'
WINDOW w AS (PARTITION BY group_id, topic, partition_no ORDER BY us, seq)
QUALIFY to_offset <= from_offset
