SELECT trace_id, topic, partition_no, record_offset, client_id, c.correlation_id AS reported_id,
    m.correlation_id AS message_id, if(c.correlation_id IS NULL, 'missing', 'different') AS conflict_kind
FROM first_traces c
JOIN stored_messages m USING (topic, partition_no, record_offset)
WHERE trace_type = 'CONSUME' AND m.correlation_id IS NOT NULL AND c.correlation_id IS DISTINCT FROM m.correlation_id
