SELECT seq, make_timestamp(ts) AS record_ts, trace_id, trace_type, topic, partition_no, record_offset,
    correlation_id, client_id, group_id, trace_date
FROM raw_records
WHERE decodes
