WITH matches AS (
    SELECT group_id, stream_us - lag(ts) OVER w AS age_us
    FROM (SELECT *, max(ts) OVER (ORDER BY seq) AS stream_us FROM dated_traces)
    WHERE well_formed AND trace_type IN ('CONSUME', 'COMMIT')
    WINDOW w AS (PARTITION BY topic, partition_no, record_offset, group_id ORDER BY seq)
    QUALIFY trace_type = 'COMMIT' AND lag(trace_type) OVER w = 'CONSUME'
)
SELECT group_id, expiry_s, count(*) AS matched, count(*) FILTER (age_us > expiry_s * 1e6) AS expired,
    expired / count(*) AS lost_share
FROM (SELECT *, unnest([10, 60, 300, 1800, 21600, 86400]) AS expiry_s FROM matches)
GROUP BY group_id, expiry_s
