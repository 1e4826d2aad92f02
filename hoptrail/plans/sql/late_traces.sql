SELECT seq, trace_id, trace_type, make_timestamp(ts) AS record_ts, make_timestamp(stream_us) AS stream_time,
    (stream_us - ts) // 1000 AS behind_ms, stream_us - ts > 86400e6 AS expired
FROM (
    SELECT *, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_us
    FROM dated_traces
)
WHERE stream_us - ts > 300e6
