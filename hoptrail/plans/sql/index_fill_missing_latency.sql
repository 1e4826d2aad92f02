SELECT trace_id, trace_type, topic, partition_no, record_offset, correlation_id, client_id, group_id, trace_date,
    coalesce(duration_ms, if(well_formed AND trace_type = 'CONSUME', (us - sent_us) // 1000, NULL)) AS duration_ms
FROM dated_documents
LEFT JOIN (
    SELECT topic, partition_no, record_offset, max(us) AS sent_us
    FROM good_documents
    WHERE trace_type = 'SEND'
    GROUP BY ALL
) USING (topic, partition_no, record_offset)
