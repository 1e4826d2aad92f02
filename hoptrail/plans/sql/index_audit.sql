SELECT d.trace_id, d.trace_type, d.topic, d.partition_no, d.record_offset, d.duration_ms,
    count(s.trace_id) AS sends,
    CASE
        WHEN count(s.trace_id) = 0 THEN 'no_send'
        WHEN NOT bool_or((d.us - s.us) // 1000 = d.duration_ms) THEN 'wrong_duration'
        WHEN d.trace_type = 'ACK'
            AND NOT bool_or(
                (d.us - s.us) // 1000 = d.duration_ms AND s.correlation_id IS NOT DISTINCT FROM d.correlation_id
            ) THEN 'wrong_correlation_id'
    END AS fault
FROM good_documents d
LEFT JOIN good_documents s ON s.trace_type = 'SEND' AND s.topic = d.topic AND s.partition_no = d.partition_no
    AND s.record_offset = d.record_offset
WHERE d.trace_type IN ('ACK', 'CONSUME') AND d.duration_ms IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6
HAVING fault IS NOT NULL
