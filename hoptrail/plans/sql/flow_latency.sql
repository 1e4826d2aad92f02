SELECT correlation_id, origin_topic, make_timestamp(start_us) AS started_at, make_timestamp(end_us) AS ended_at,
    sends, coalesce(deliveries, 0) AS deliveries, (end_us - start_us) // 1000 AS end_to_end_ms
FROM (
    SELECT correlation_id, first(topic ORDER BY us, seq) AS origin_topic, min(us) AS start_us, count(*) AS sends
    FROM first_traces
    WHERE trace_type = 'SEND' AND correlation_id IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT correlation_id, count(*) AS deliveries, max(us) AS end_us
    FROM (
        SELECT correlation_id, topic, partition_no, record_offset, group_id, min(us) AS us
        FROM placed_traces
        WHERE trace_type = 'CONSUME'
        GROUP BY ALL
    )
    GROUP BY ALL
) USING (correlation_id)
