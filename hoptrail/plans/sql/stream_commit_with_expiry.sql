SELECT seq, if(matched, read.seq, NULL) AS consume_seq, trace_id, topic, partition_no, record_offset,
    if(matched, read.id, correlation_id) AS correlation_id, group_id,
    if(matched, (us - read.us) // 1000, NULL) AS duration_ms
FROM (
    SELECT *, lag(trace_type) OVER w = 'CONSUME' AND stream_us - lag(ts) OVER w <= 1800e6 AS matched,
        lag({'seq': seq, 'us': us, 'id': correlation_id}) OVER w AS read
    FROM (SELECT *, max(ts) OVER (ORDER BY seq) AS stream_us FROM dated_traces)
    WHERE well_formed AND trace_type IN ('CONSUME', 'COMMIT')
    WINDOW w AS (PARTITION BY topic, partition_no, record_offset, group_id ORDER BY seq)
)
WHERE trace_type = 'COMMIT'
