SELECT trace_id, if(has_ended, 'archive', 'index') AS location,
    if(has_ended, CAST(make_timestamp(end_us) AS DATE), NULL) AS archive_day, trace_type, topic, partition_no,
    record_offset, correlation_id, client_id, group_id, trace_date, duration_ms
FROM (
    SELECT *, end_us < epoch_us(TIMESTAMP '2025-02-10') AS has_ended
    FROM (
        SELECT *, if(correlation_id IS NULL, us, max(us) OVER (PARTITION BY correlation_id)) AS end_us
        FROM dated_documents
    )
)
