SELECT topic, partition_no, record_offset, make_timestamp(ts) AS record_ts, correlation_id
FROM stored_messages
WHERE subscribed AND correlation_id IS NOT NULL
