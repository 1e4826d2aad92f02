SELECT group_id, topic, count(*) AS commits, count(*) FILTER (record_offset < 0) AS empty_commits,
    count(*) FILTER (advance > 0) AS forward_commits, count(*) FILTER (advance = 0) AS idle_commits,
    count(*) FILTER (advance < 0) AS backward_commits, avg(advance) FILTER (advance > 0) AS avg_advance,
    max(advance) FILTER (advance > 0) AS max_advance, avg(interval_ms) AS avg_interval_ms
FROM placed_traces
LEFT JOIN (
    SELECT seq, record_offset - lag(record_offset) OVER w AS advance, (us - lag(us) OVER w) // 1000 AS interval_ms
    FROM placed_traces
    WHERE trace_type = 'COMMIT' AND record_offset >= 0
    WINDOW w AS (PARTITION BY group_id, topic, partition_no ORDER BY us, seq)
) USING (seq)
WHERE trace_type = 'COMMIT'
GROUP BY ALL
