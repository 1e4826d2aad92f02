-- ``turn`` is a row's position in the merged streams, and ``now`` stream time then. Times are in microseconds.
WITH clock AS (
    SELECT turn, max(epoch_us(record_ts)) OVER (ORDER BY turn) AS now
    FROM (
        SELECT 2 * CAST(seq AS HUGEINT) + 1 AS turn, record_ts FROM traces
        UNION ALL
        SELECT 2 * CAST(seq AS HUGEINT), record_ts FROM message_log
    )
),
arrived AS (SELECT *, 2 * CAST(seq AS HUGEINT) + 1 AS turn FROM good_traces),
delivered AS (
    SELECT seq, 2 * CAST(seq AS HUGEINT) AS turn, topic, partition_no, record_offset, epoch_us(record_ts) AS ts,
        coalesce(try(decode(id_bytes)), replace(decode(id_bytes, 'replace'), '?', chr(65533))) AS correlation_id
    FROM (SELECT *, list_filter(headers, lambda h: h.key = 'correlation_id')[-1].value AS id_bytes FROM message_log)
    WHERE regexp_matches(topic, '^[a-zA-Z0-9]')
),
paired AS (
    SELECT s.seq AS send_seq, m.seq AS message_seq, s.trace_id, s.us, m.topic, m.partition_no, m.record_offset,
        greatest(s.ts, m.ts) AS ts, clock.turn
    FROM arrived AS s
    JOIN delivered AS m USING (correlation_id)
    JOIN clock ON clock.turn = greatest(s.turn, m.turn)
    WHERE s.trace_type = 'SEND' AND abs(s.ts - m.ts) <= 300_000_000
        AND now - if(s.turn < m.turn, s.ts, m.ts) <= 86_400_000_000
),
matched AS (
    SELECT r.seq, send_seq, message_seq, r.trace_id, r.trace_type, topic, partition_no, record_offset,
        (r.us - p.us) // 1000 AS duration_ms
    FROM arrived AS r
    JOIN paired AS p USING (topic, partition_no, record_offset)
    JOIN (VALUES ('ACK', 120_000_000, 86_400_000_000), ('CONSUME', 86_400_000_000, 172_800_000_000))
        AS limits (trace_type, reach, retention) USING (trace_type)
    JOIN clock ON clock.turn = greatest(r.turn, p.turn)
    WHERE abs(r.ts - p.ts) <= reach AND now - if(r.turn < p.turn, r.ts, p.ts) <= retention
)
SELECT * FROM matched
UNION ALL
SELECT send_seq, send_seq, message_seq, trace_id, 'SEND', topic, partition_no, record_offset, NULL
FROM paired
UNION ALL
SELECT seq, NULL, NULL, trace_id, trace_type, topic, partition_no, record_offset, NULL
FROM arrived
WHERE trace_type = 'CONSUME' AND seq NOT IN (SELECT seq FROM matched)
