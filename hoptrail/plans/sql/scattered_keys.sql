SELECT topic, count(*) AS keys, sum(messages)::BIGINT AS keyed_messages,
    count(*) FILTER (partitions > 1) AS scattered_keys, sum(strays)::BIGINT AS stray_messages,
    first(key_hex ORDER BY strays DESC, key_hex) FILTER (partitions > 1) AS worst_key_hex
FROM (
    SELECT topic, hex(record_key) AS key_hex, count(DISTINCT partition_no) AS partitions, count(*) AS messages,
        count(*) - max(in_partition) AS strays
    FROM (
        SELECT *, count(*) OVER (PARTITION BY topic, partition_no, record_key) AS in_partition
        FROM stored_messages
        WHERE record_key IS NOT NULL
    )
    GROUP BY 1, 2
)
GROUP BY topic
