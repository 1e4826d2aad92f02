SELECT make_timestamp(us)::DATE AS trace_day, topic, group_id, count(*) AS consumes,
    count(*) FILTER (n > 1) AS repeats,
    count(DISTINCT (partition_no, record_offset)) FILTER (n > 1) AS repeated_records,
    count(*) FILTER (n > 1) / count(*) AS rate
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY topic, partition_no, record_offset, group_id ORDER BY us, trace_id) AS n
    FROM good_documents
    WHERE trace_type = 'CONSUME' AND topic IS NOT NULL AND partition_no IS NOT NULL AND record_offset IS NOT NULL
)
GROUP BY ALL
