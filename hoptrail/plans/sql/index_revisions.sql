SELECT seq, trace_id, trace_type,
    CASE
        WHEN row_number() OVER w = 1 THEN 'added'
        WHEN lag(content) OVER w = content THEN 'repeated'
        WHEN lag(duration_ms) OVER w IS NULL AND duration_ms IS NOT NULL THEN 'latency_gained'
        WHEN lag(duration_ms) OVER w IS NOT NULL AND duration_ms IS NULL THEN 'latency_lost'
        ELSE 'altered'
    END AS change,
    lag(duration_ms) OVER w AS previous_ms, duration_ms
FROM (
    SELECT *,
        json_array(
            trace_type, topic, partition_no, record_offset, correlation_id, client_id, group_id, trace_date,
            duration_ms
        ) AS content
    FROM (SELECT * FROM aggregated_records WHERE trace_id IS NOT NULL UNION ALL BY NAME SELECT * FROM trace_index)
)
WINDOW w AS (PARTITION BY trace_id ORDER BY seq NULLS FIRST)
QUALIFY seq IS NOT NULL
