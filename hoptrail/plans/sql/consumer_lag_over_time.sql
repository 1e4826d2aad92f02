WITH commits AS (
    SELECT *, date_trunc('hour', make_timestamp(us)) AS hour_start
    FROM placed_traces
    WHERE trace_type = 'COMMIT' AND record_offset >= 0
),
stored AS (SELECT *, date_trunc('hour', make_timestamp(ts)) AS hour_start FROM stored_messages),
hours AS (
    SELECT group_id, topic, partition_no, hour_start
    FROM commits
    UNION
    SELECT group_id, topic, partition_no, hour_start
    FROM (SELECT DISTINCT group_id, topic, partition_no FROM commits)
    JOIN stored USING (topic, partition_no)
),
offsets AS (
    SELECT *,
        (
            SELECT max(record_offset)
            FROM stored m
            WHERE m.topic = h.topic AND m.partition_no = h.partition_no AND m.hour_start <= h.hour_start
        ) AS end_offset,
        (
            SELECT last(record_offset ORDER BY us, seq)
            FROM commits c
            WHERE c.group_id IS NOT DISTINCT FROM h.group_id AND c.topic = h.topic
                AND c.partition_no = h.partition_no AND c.hour_start <= h.hour_start
        ) AS committed_offset
    FROM hours h
)
SELECT *, if(end_offset < committed_offset, 0, end_offset - committed_offset) AS lag_offsets
FROM offsets
