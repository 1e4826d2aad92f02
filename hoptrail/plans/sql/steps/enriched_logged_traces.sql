-- All four kinds of enriched trace from the JSON trace topic, one row per match.
SELECT seq, trace_id, trace_type, topic, partition_no, record_offset, correlation_id, client_id, group_id,
    trace_date, NULL::BIGINT AS duration_ms, NULL::BIGINT AS partner_seq, pair_us
FROM logged_send_pairs
UNION ALL
SELECT t.seq, t.trace_id, t.trace_type, topic, partition_no, record_offset, p.correlation_id, t.client_id,
    t.group_id, t.trace_date, (t.us - p.us) // 1000, p.seq, p.pair_us
FROM logged_traces t
JOIN logged_send_pairs p USING (topic, partition_no, record_offset)
WHERE t.trace_type = 'ACK' AND abs(t.ts - p.pair_us) <= 120e6
UNION ALL
SELECT t.seq, t.trace_id, t.trace_type, t.topic, t.partition_no, t.record_offset, t.correlation_id, t.client_id,
    t.group_id, t.trace_date, (t.us - p.us) // 1000, p.seq, p.pair_us
FROM logged_traces t
LEFT JOIN logged_send_pairs p ON p.topic = t.topic AND p.partition_no = t.partition_no
    AND p.record_offset = t.record_offset AND abs(t.ts - p.pair_us) <= 86400e6
WHERE t.trace_type = 'CONSUME'
UNION ALL
SELECT seq, trace_id, trace_type, topic, partition_no, record_offset, if(matched, read.id, correlation_id),
    client_id, group_id, trace_date, if(matched, (us - read.us) // 1000, NULL), if(matched, read.seq, NULL), NULL
FROM (
    SELECT *, lag(trace_type) OVER w = 'CONSUME' AS matched,
        lag({'seq': seq, 'us': us, 'id': correlation_id}) OVER w AS read
    FROM logged_traces
    WHERE trace_type IN ('CONSUME', 'COMMIT')
    WINDOW w AS (PARTITION BY topic, partition_no, record_offset, group_id ORDER BY seq)
)
WHERE trace_type = 'COMMIT'
