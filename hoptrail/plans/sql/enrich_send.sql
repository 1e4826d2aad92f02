SELECT seq, trace_id, topic, partition_no, record_offset, correlation_id, client_id, trace_date,
    make_timestamp(pair_us) AS pair_ts
FROM send_pairs
