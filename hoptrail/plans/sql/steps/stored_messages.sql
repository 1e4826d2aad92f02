-- One row per message. DuckDB marks a byte that isn't UTF-8 with a question mark, which is turned into U+FFFD.
SELECT topic, partition_no, record_offset, record_ts, epoch_us(record_ts) AS ts, record_key, record_value,
    coalesce(try(decode(id_bytes)), replace(decode(id_bytes, 'replace'), '?', chr(65533))) AS correlation_id,
    regexp_matches(topic, '^[a-zA-Z0-9]') AS subscribed
FROM (SELECT *, list_filter(headers, lambda h: h.key = 'correlation_id')[-1].value AS id_bytes FROM messages)
QUALIFY row_number() OVER (PARTITION BY topic, partition_no, record_offset) = 1
