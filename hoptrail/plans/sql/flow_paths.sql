SELECT route, count(*) AS flows, sum(messages)::BIGINT AS messages, avg(span_ms) AS avg_span_ms,
    max(span_ms) AS max_span_ms
FROM (
    SELECT
        string_agg(
            topic, ' > '
            ORDER BY ts, topic, partition_no, record_offset
        ) FILTER (topic IS DISTINCT FROM previous) AS route,
        count(*) AS messages, (max(ts) - min(ts)) // 1000 AS span_ms
    FROM (
        SELECT *,
            lag(topic) OVER (
                PARTITION BY correlation_id
                ORDER BY ts, topic, partition_no, record_offset
            ) AS previous
        FROM stored_messages
        WHERE subscribed AND correlation_id IS NOT NULL
    )
    GROUP BY correlation_id
)
GROUP BY ALL
