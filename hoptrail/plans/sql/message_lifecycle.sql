SELECT topic, partition_no, record_offset, correlation_id, make_timestamp(sent_us) AS sent_at,
    make_timestamp(acked_us) AS acked_at, make_timestamp(read_us) AS first_consumed_at, consumes, reading_groups,
    committed_groups
FROM lifecycles
