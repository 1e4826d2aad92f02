SELECT topic, partition_no, messages, value_bytes, messages / avg(messages) OVER (PARTITION BY topic) AS skew,
    top_key_hex, coalesce(top_key_messages, 0) AS top_key_messages
FROM (
    SELECT topic, partition_no, count(*) AS messages,
        coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
    FROM stored_messages
    GROUP BY ALL
)
LEFT JOIN (
    SELECT topic, partition_no, hex(record_key) AS top_key_hex, count(*) AS top_key_messages
    FROM stored_messages
    WHERE record_key IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY topic, partition_no ORDER BY top_key_messages DESC, top_key_hex) = 1
) USING (topic, partition_no)
