SELECT topic, partition_no, record_offset, correlation_id, first_value(record_offset) OVER w AS original_offset,
    row_number() OVER w - 1 AS copy_no, (ts - first_value(ts) OVER w) // 1000 AS delay_ms
FROM stored_messages
WHERE correlation_id IS NOT NULL
WINDOW w AS (PARTITION BY topic, partition_no, correlation_id, record_key, record_value ORDER BY record_offset)
QUALIFY copy_no > 0
