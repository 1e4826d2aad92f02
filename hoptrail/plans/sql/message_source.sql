SELECT topic, partition_no, count(*) AS messages, min(record_offset) AS first_offset,
    max(record_offset) AS last_offset, max(record_offset) - min(record_offset) + 1 - count(*) AS missing_offsets,
    coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes, make_timestamp(max(ts)) AS last_ts
FROM stored_messages
WHERE subscribed
GROUP BY ALL
