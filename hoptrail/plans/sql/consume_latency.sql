SELECT c.trace_id, c.topic, c.partition_no, c.record_offset, c.group_id, c.client_id AS consumer_id,
    p.client_id AS producer_id, make_timestamp(p.us) AS sent_at, make_timestamp(c.us) AS consumed_at,
    (c.us - p.us) // 1000 AS duration_ms
FROM first_traces c
LEFT JOIN first_send_pairs p ON p.topic = c.topic AND p.partition_no = c.partition_no
    AND p.record_offset = c.record_offset AND abs(c.ts - p.pair_us) <= 86400e6
WHERE c.trace_type = 'CONSUME'
QUALIFY row_number() OVER (PARTITION BY c.seq ORDER BY p.pair_us DESC, p.seq DESC) = 1
