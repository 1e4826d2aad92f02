WITH documents AS (
    SELECT topic, trace_type, date_trunc('hour', make_timestamp(us)) AS hour_start
    FROM good_documents
    WHERE topic IS NOT NULL
),
hours AS (
    SELECT topic, day + to_hours(unnest(range(24))) AS hour_start
    FROM (SELECT DISTINCT topic, hour_start::DATE AS day FROM documents)
)
SELECT topic, hour_start, count(*) FILTER (trace_type = 'SEND') AS sends,
    count(*) FILTER (trace_type = 'ACK') AS acks, count(*) FILTER (trace_type = 'CONSUME') AS consumes,
    count(*) FILTER (trace_type = 'COMMIT') AS commits,
    (
        SELECT count(*)
        FROM documents d
        WHERE d.topic = h.topic AND d.trace_type = 'SEND'
            AND d.hour_start BETWEEN h.hour_start - INTERVAL 23 HOUR AND h.hour_start
    ) AS sends_24h
FROM hours h
LEFT JOIN documents USING (topic, hour_start)
GROUP BY h.topic, h.hour_start
